"""A small causal self-attention model of subword ids, in numpy.

Each position reads its own embedding and, by attention weighted with learned
distances, those of up to 31 positions before it. It predicts the next id as
one of the most frequent ids or as "another one"; which other one follows from
how frequent those are in the corpus. The frequent ids are in groups: the model
predicts the group first, then the member, so it computes few of the chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 16
WIDTH = 24
GROUPS = 32
MEMBERS = 32
CLASSES = GROUPS * MEMBERS
EMBEDDED = 1024
BATCH_BLOCKS = 32
OUTPUT_BATCHES = 16
TRAINING_BLOCKS = 64
RATE = 0.01
LARGEST = np.float32(40)

# Distance of each key of a window of two blocks from each query of the second,
# and what a query sees: no later key, and an empty first block not at all.
DISTANCE = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)
AT = np.maximum(DISTANCE, 0)
VISIBLE = np.stack([DISTANCE >= 0, (DISTANCE >= 0) & (np.arange(2 * BLOCK) >= BLOCK)]).astype(np.float32)


class Vocabulary:
    """How ids are embedded and predicted, from their counts in the corpus.
    There are more ids than classes."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        size, half = len(counts), EMBEDDED // 2
        self.row = half + np.arange(size) % half
        self.row[order[:half]] = np.arange(half)
        self.kind = np.full(size, CLASSES - 1)
        self.kind[order[:CLASSES - 1]] = np.arange(CLASSES - 1)
        smooth = counts + 0.5
        others = self.kind == CLASSES - 1
        self.within = np.where(others, np.log(smooth / smooth[others].sum()), 0.0)
        self.start = np.log(np.bincount(self.kind, smooth, CLASSES) / smooth.sum()).astype(np.float32)


def initial(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Parameters before training: the same on every machine."""
    random = np.random.default_rng(7)
    start = vocabulary.start.reshape(GROUPS, MEMBERS)

    def matrix(rows: int, columns: int) -> np.ndarray:
        return (random.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

    return {"embed": matrix(EMBEDDED, WIDTH) * np.float32(np.sqrt(EMBEDDED) / 2), "query": matrix(WIDTH, WIDTH),
            "key": matrix(WIDTH, WIDTH), "value": matrix(WIDTH, WIDTH), "own": matrix(WIDTH, WIDTH),
            "context": matrix(WIDTH, WIDTH), "distance": np.zeros(2 * BLOCK, np.float32),
            "group": matrix(WIDTH, GROUPS) * np.float32(0.1), "group_bias": np.log(np.exp(start).sum(1)),
            "member": (matrix(WIDTH, CLASSES) * np.float32(0.1)).reshape(WIDTH, GROUPS, MEMBERS).transpose(1, 0, 2).copy(),
            "member_bias": start.copy()}


def windows(texts: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of embedding rows, blocks of the ids that follow them (-1: none in
    both), and which blocks are scored.

    Every text gives one empty block and then its own, so that two neighbouring
    blocks form a window: the second is scored, with the first as context.
    """
    lengths = np.array([len(t) - 1 for t in texts])
    blocks = 1 + -(-lengths // BLOCK)
    starts = np.cumsum(blocks) - blocks
    inputs, targets = (np.full(blocks.sum() * BLOCK, -1, np.int64) for _ in range(2))
    for text, start, length in zip(texts, (starts + 1) * BLOCK, lengths):
        inputs[start:start + length] = vocabulary.row.take(text[:-1])
        targets[start:start + length] = text[1:]
    scored = np.ones(blocks.sum(), bool)
    scored[starts] = False
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), np.flatnonzero(scored)


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _each(a: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Every row of ``a`` times a matrix, in one product."""
    return (_flat(a) @ matrix).reshape(*a.shape[:-1], -1)


def _forward(p: dict[str, np.ndarray], rows: np.ndarray, empty: np.ndarray) -> tuple:
    """Activations for windows of embedding rows (n, 2 * BLOCK)."""
    x = p["embed"].take(rows, 0)
    now = x[:, BLOCK:]
    q, k, v = _each(now, p["query"]), _each(x, p["key"]), _each(x, p["value"])
    weights = (q * np.float32(WIDTH ** -0.5)) @ np.ascontiguousarray(k.transpose(0, 2, 1))
    weights += p["distance"][AT]
    np.exp(np.minimum(weights, LARGEST, out=weights), out=weights)
    weights *= VISIBLE.take(empty.astype(np.int64), 0)
    weights /= weights.sum(-1, keepdims=True)
    seen = weights @ v
    hidden = np.tanh(_each(now, p["own"]) + _each(seen, p["context"]))
    return x, now, q, k, v, weights, seen, hidden


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, and where."""
    order = np.argsort(groups, kind="stable")
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
    for group, (start, end) in enumerate(zip([0, *ends], ends)):
        if end > start:
            yield group, order[start:end]


def _chosen(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The log-probability of one ``wanted`` column in each row. Overwrites ``logits``."""
    chosen = logits[np.arange(len(wanted)), wanted]
    return chosen - np.log(np.exp(logits, out=logits).sum(-1))


def _slopes(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Gradients of the loss of each row by its ``logits``, which are overwritten."""
    logits -= logits.max(-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(-1, keepdims=True)
    logits[np.arange(len(wanted)), wanted] -= 1
    return logits


def _windows_of(rows: np.ndarray, scored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the windows that end in the ``scored`` blocks, and
    which of them have an empty first block."""
    return np.concatenate([np.maximum(rows[scored - 1], 0), np.maximum(rows[scored], 0)], 1), rows[scored - 1, 0] < 0


class Scorer:
    """A trained model as tables by embedding row, so that scoring a position
    looks up its products with the parameters instead of computing them."""

    def __init__(self, p: dict[str, np.ndarray], vocabulary: Vocabulary):
        self.parameters, self.vocabulary, self.distance = p, vocabulary, p["distance"][AT]
        self.query = p["embed"] @ p["query"] * np.float32(WIDTH ** -0.5)
        self.own = p["embed"] @ p["own"]
        self.key = p["embed"] @ p["key"]
        # The last column adds up the attention weights.
        self.value = np.hstack([p["embed"] @ p["value"] @ p["context"], np.ones((EMBEDDED, 1), np.float32)])

    def _hidden(self, rows: np.ndarray, empty: np.ndarray) -> np.ndarray:
        """As ``_forward``, for windows of embedding rows; one row a position."""
        now = rows[:, BLOCK:]
        weights = self.query.take(now, 0) @ np.ascontiguousarray(self.key.take(rows, 0).transpose(0, 2, 1))
        weights += self.distance
        np.exp(np.minimum(weights, LARGEST, out=weights), out=weights)
        weights *= VISIBLE.take(empty.astype(np.int64), 0)
        seen = weights @ self.value.take(rows, 0)
        hidden = seen[..., :-1] / seen[..., -1:]
        hidden += self.own.take(now, 0)
        return _flat(np.tanh(hidden, out=hidden))

    def _chances(self, hidden: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The log-probability of one id after each position."""
        p = self.parameters
        groups, members = np.divmod(self.vocabulary.kind.take(ids), MEMBERS)
        found = _chosen(hidden @ p["group"] + p["group_bias"], groups) + self.vocabulary.within.take(ids)
        for group, at in _by_group(groups):
            found[at] += _chosen(hidden.take(at, 0) @ p["member"][group] + p["member_bias"][group], members[at])
        return found

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log-probability of every id of the texts but their first
        ones, in order. Each is scored once, in one window."""
        rows, targets, scored = windows(texts, self.vocabulary)
        found = []
        for start in range(0, len(scored), OUTPUT_BATCHES * BATCH_BLOCKS):
            some = scored[start:start + OUTPUT_BATCHES * BATCH_BLOCKS]
            hidden = np.concatenate([self._hidden(*_windows_of(rows, some[part:part + BATCH_BLOCKS]))
                                     for part in range(0, len(some), BATCH_BLOCKS)])
            wanted = targets[some].ravel()
            real = np.flatnonzero(wanted >= 0)
            found.append(self._chances(hidden.take(real, 0), wanted[real]))
        return np.concatenate(found) if found else np.zeros(0)


def _gradients(p: dict[str, np.ndarray], rows: np.ndarray, empty: np.ndarray, kinds: np.ndarray) -> dict:
    """Gradients of the mean loss; ``kinds`` are the classes to predict, -1 none."""
    x, now, q, k, v, weights, seen, hidden = _forward(p, rows, empty)
    real = np.flatnonzero(kinds.ravel() >= 0)
    share = np.float32(1 / max(1, len(real)))
    groups, members = np.divmod(kinds.ravel()[real], MEMBERS)
    h = _flat(hidden)[real]
    slope = _slopes(h @ p["group"] + p["group_bias"], groups) * share
    g = {"group": h.T @ slope, "group_bias": slope.sum(0),
         "member": np.zeros_like(p["member"]), "member_bias": np.zeros_like(p["member_bias"])}
    back = slope @ p["group"].T
    for group, at in _by_group(groups):
        slope = _slopes(h[at] @ p["member"][group] + p["member_bias"][group], members[at]) * share
        g["member"][group], g["member_bias"][group] = h[at].T @ slope, slope.sum(0)
        back[at] += slope @ p["member"][group].T
    inner = np.zeros_like(hidden)
    _flat(inner)[real] = back
    inner *= 1 - hidden * hidden
    g["own"], g["context"] = _flat(now).T @ _flat(inner), _flat(seen).T @ _flat(inner)
    d_seen = _each(inner, p["context"].T)
    d_value = weights.transpose(0, 2, 1) @ d_seen
    d_weights = d_seen @ v.transpose(0, 2, 1)
    d_weights = weights * (d_weights - (d_weights * weights).sum(-1, keepdims=True))
    g["distance"] = np.bincount(AT.ravel(), d_weights.sum(0).ravel(), 2 * BLOCK).astype(np.float32)
    d_weights *= np.float32(WIDTH ** -0.5)
    d_query, d_key = d_weights @ k, d_weights.transpose(0, 2, 1) @ q
    g["query"], g["key"], g["value"] = _flat(now).T @ _flat(d_query), _flat(x).T @ _flat(d_key), _flat(x).T @ _flat(d_value)
    d_x = _each(d_key, p["key"].T) + _each(d_value, p["value"].T)
    d_x[:, BLOCK:] += _each(inner, p["own"].T) + _each(d_query, p["query"].T)
    cells = rows.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    g["embed"] = np.bincount(cells.ravel(), d_x.ravel(), EMBEDDED * WIDTH).reshape(EMBEDDED, WIDTH).astype(np.float32)
    return g


def train(p: dict[str, np.ndarray], vocabulary: Vocabulary, texts: list[np.ndarray], rate: float = RATE) -> None:
    """Improve ``p`` in place by one pass over ``texts`` (Adam)."""
    rows, targets, scored = windows(texts, vocabulary)
    scored = np.random.default_rng(len(scored)).permutation(scored)
    mean, square = ({name: np.zeros_like(a) for name, a in p.items()} for _ in range(2))
    for step, part in enumerate(range(0, len(scored), TRAINING_BLOCKS), 1):
        at = scored[part:part + TRAINING_BLOCKS]
        wanted = targets[at]
        kinds = np.where(wanted >= 0, vocabulary.kind[np.maximum(wanted, 0)], -1)
        for name, slope in _gradients(p, *_windows_of(rows, at), kinds).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope * slope - square[name])
            p[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
