"""The history of the hospital dimension against the dimension of what had arrived, and star ratings against the best split."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitalstar.plans import history, queries
from vitalstar.plans.model import RawExtracts, StarModel


class ArrivedExtracts(RawExtracts):
    """The extracts as they were at a moment."""

    moment = None

    def table(self, name):
        df = super().table(name)
        return df.where(F.col("received_at") <= F.lit(self.moment)) if "received_at" in df.columns else df


def dimension_at(spark, folder, moment):
    extracts = ArrivedExtracts(spark, folder)
    extracts.moment = moment
    return StarModel(extracts).hospital_dimension.where("facility_id is not null").drop(*history.UNFILLED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_gives_the_dimension_of_any_moment(spark, folder, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    queries.hospital_history(spark, folder, str(tmp_path))
    periods = history.read_history(spark.newSession(), str(tmp_path))
    rows = sorted(periods.collect(), key=lambda r: (r.facility_id, r.valid_from is not None, r.valid_from))
    moments = sorted(r.valid_from for r in rows if r.valid_from)
    for moment in (moments[0] - dt.timedelta(days=1), moments[0], moments[len(moments) // 2], moments[-1] + dt.timedelta(days=400)):
        got, want = (sorted(map(str, df.collect())) for df in (history.hospitals_as_of(periods, moment), dimension_at(spark, folder, moment)))
        assert got == want and got
    for a, b in zip(rows, rows[1:], strict=False):
        if a.facility_id == b.facility_id:
            assert a.valid_to == b.valid_from and a[3:] != b[3:]
        else:
            assert a.valid_to is None


def least_loss(values, groups):
    values = np.sort(values)
    return min(sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) for cuts in combinations(range(1, len(values)), groups - 1))
