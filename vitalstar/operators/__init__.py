"""DataFrame operators: layout reshapes, entity reconciliation and distributed position buckets."""
