"""A gated recurrent network over sequences of classes, in numpy.

It reads many sequences side by side in windows of a fixed number of steps and carries its
state from one window to the next, in training with gradients cut at the window's
beginning (truncated backpropagation), in scoring to the end of each sequence.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
STEPS = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedNetwork:
    """Predicts the class of each token from those before it; class 0 ends a sequence and precedes the first."""

    def __init__(self, classes: int, hidden: int = HIDDEN):
        random = np.random.Generator(np.random.PCG64(3))
        self.hidden = hidden
        self.p = {"input": random.normal(0, 0.1, (classes, 3 * hidden)), "state": random.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
                  "output": random.normal(0, 0.1, (hidden, classes)), "bias": np.zeros(classes)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _step(self, h: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        n, x, s = self.hidden, self.p["input"][seen], h @ self.p["state"]
        gates = _sigmoid(x[:, :2 * n] + s[:, :2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * s[:, 2 * n:])
        return new + keep * (h - new), keep, reset, new, s[:, 2 * n:]

    def _log_shares(self, h: np.ndarray) -> np.ndarray:
        logits = h @ self.p["output"] + self.p["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def score(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The natural log probability of each whole sequence of classes."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[k]) for k in order])
        total, h = np.zeros(len(order)), np.zeros((len(order), self.hidden), np.float32)
        before = np.zeros(len(order), dtype=np.int64)
        for begin in range(0, int(lengths.max(initial=0)), STEPS):
            live = int(np.searchsorted(-lengths, -begin))
            target = np.zeros((STEPS, live), dtype=np.int64)
            for lane, k in enumerate(order[:live]):
                part = sequences[k][begin:begin + STEPS]
                target[:len(part), lane] = part
            states, wanted, lanes = [], [], []
            for t in range(STEPS):
                now = int(np.searchsorted(-lengths, -(begin + t)))
                if not now:
                    break
                h = self._step(h[:now], before[:now])[0]
                before = target[t, :now]
                states.append(h)
                wanted.append(before)
                lanes.append(np.arange(now))
            at, lane = np.concatenate(wanted), np.concatenate(lanes)
            every = np.concatenate(states)
            for a in range(0, len(at), 8192):
                some = slice(a, a + 8192)
                found = self._log_shares(every[some])[np.arange(len(at[some])), at[some]]
                total += np.bincount(lane[some], found, len(total))
        out = np.empty(len(order))
        out[order] = total
        return out

    def train(self, sequences: list[np.ndarray], updates: int | None = 500, lanes: int = 96, rate: float = 0.01) -> None:
        """Fit by Adam on the sequences laid end to end in ``lanes`` parallel streams, as often as needed.

        Without a number of updates, every token is read once.
        """
        stream = np.concatenate(sequences) if sequences else np.zeros(0, np.int64)
        if len(stream) < 2:
            return
        windows = -(-len(stream) // (lanes * STEPS))
        updates = updates or windows
        stream = np.resize(stream, lanes * STEPS * windows).reshape(lanes, -1)
        # The last window of a lane ends with the first token of the next.
        stream = np.column_stack([stream, np.roll(stream[:, 0], -1)]).astype(np.int64)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        h, at = np.zeros((lanes, self.hidden), np.float32), 0
        for update in range(1, updates + 1):
            if at + STEPS + 1 > stream.shape[1]:
                h, at = np.zeros_like(h), 0
            slopes, h = self._slopes(stream[:, at:at + STEPS + 1], h)
            at += STEPS
            for k, (mean, square) in moments.items():
                g = np.clip(slopes[k], -1, 1)
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                step = mean / (1 - 0.9**update) / (np.sqrt(square / (1 - 0.99**update)) + 1e-6)
                self.p[k] -= np.float32(rate * (1 - update / (updates + 1))) * step

    def _slopes(self, tokens: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, and the state at its end."""
        n, lanes, steps = self.hidden, len(tokens), tokens.shape[1] - 1
        past, made = [], []
        for t in range(steps):
            # A sequence starts from a fresh state, as in scoring.
            h = np.where((tokens[:, t] == 0)[:, None], np.float32(0), h)
            past.append(h)
            made.append(self._step(h, tokens[:, t]))
            h = made[-1][0]
        every, target = np.concatenate([m[0] for m in made]), tokens[:, 1:].T.reshape(-1)
        error = every @ self.p["output"] + self.p["bias"]
        error = np.exp(error - error.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        out = {k: np.zeros_like(v) for k, v in self.p.items()}
        out["output"], out["bias"] = every.T @ error, error.sum(axis=0)
        from_output = (error @ self.p["output"].T).reshape(steps, lanes, n)
        later = np.zeros((lanes, n), np.float32)
        to_input, to_state = np.empty((2, steps, lanes, 3 * n), np.float32)
        for t in reversed(range(steps)):
            _, keep, reset, new, s = made[t]
            d = from_output[t] + later
            d_new = d * (1 - keep) * (1 - new * new)
            to_input[t, :, :n] = d * (past[t] - new) * keep * (1 - keep)
            to_input[t, :, n:2 * n] = d_new * s * reset * (1 - reset)
            to_input[t, :, 2 * n:] = d_new
            d_state = to_state[t]
            d_state[:, :2 * n], d_state[:, 2 * n:] = to_input[t, :, :2 * n], d_new * reset
            later = np.where((tokens[:, t] == 0)[:, None], np.float32(0), d * keep + d_state @ self.p["state"].T)
        seen = np.zeros((len(self.p["input"]), steps * lanes), np.float32)
        seen[tokens[:, :-1].T.reshape(-1), np.arange(steps * lanes)] = 1
        out["input"] = seen @ to_input.reshape(-1, 3 * n)
        out["state"] = np.concatenate(past).T @ to_state.reshape(-1, 3 * n)
        return out, h
