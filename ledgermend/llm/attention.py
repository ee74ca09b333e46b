"""A small causal self-attention language model over subword ids, trained in numpy.

Attention over the tokens before decides how to mix a set of token
distributions.  The mix sums to one over the whole vocabulary without a softmax
over it, so scoring costs the same for any vocabulary.  The distributions are
fitted by expectation maximisation and the attention by gradient ascent.

A fit starts on a few texts.  ``Fit.learn`` then goes on from there over any share
of a corpus, and ``Fit.merged`` joins what was learned from all the shares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Tokens scored together; each also sees the block before it.
BLOCK = 16
SIZE = 16
EXPERTS = 32
STEP_BLOCKS = 64
# Blocks in a row that are drawn together to learn from, and how many such runs are worked on at once.
RUN = 16
STEP_RUNS = 4
RATE = 0.01
# By which of a block's places each of them and of those in the block before it is seen.
SEEN = (np.arange(2 * BLOCK)[:, None] <= np.arange(BLOCK)[None] + BLOCK).astype(np.float32)


def powers(scores: np.ndarray) -> np.ndarray:
    """e to the ``scores``, in their place, none so large or small that sums fail."""
    if scores.max() > 60 or scores.min() < -60:
        np.clip(scores, -60, 60, out=scores)
    return np.exp(scores, out=scores)


def row_sums(table: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which a matrix product finds faster for short rows."""
    return table @ np.ones((table.shape[-1], 1), table.dtype)


def turned(blocks: np.ndarray) -> np.ndarray:
    """A copy with the last two axes swapped, which matrix products read faster on their right side."""
    return np.ascontiguousarray(blocks.swapaxes(-1, -2))


def windows(rows: np.ndarray, runs: int) -> np.ndarray:
    """Each block's rows and those before it, by run, as a view; a run begins with the block before its first."""
    blocks, width = len(rows) // BLOCK // runs, rows.shape[1]
    step = BLOCK * width * rows.itemsize
    return np.ndarray((runs, blocks - 1, 2 * BLOCK, width), rows.dtype, rows,
                      strides=(blocks * step, step, width * rows.itemsize, rows.itemsize))


def folded(slopes: np.ndarray) -> np.ndarray:
    """The sum for every row of what its ``windows`` hold."""
    runs, blocks, _, width = slopes.shape
    sums = np.zeros((runs, blocks + 1, BLOCK, width), np.float32)
    sums[:, 1:] = slopes[:, :, BLOCK:]
    sums[:, :-1] += slopes[:, :, :BLOCK]
    return sums.reshape(-1, width)


def lay_blocks(ids: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out in blocks: (inputs, place of each token).

    A text takes one blank block and then the ids before each of its tokens, from
    ``start`` on.  Blank places hold -1.
    """
    blocks = -(-sizes // BLOCK) + 1
    first = (np.cumsum(blocks) - blocks) * BLOCK + BLOCK
    place = np.arange(len(ids)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    inputs = np.full(int(blocks.sum()) * BLOCK, -1)
    inputs[place[1:]] = ids[:-1]
    inputs[first] = start
    return inputs.reshape(-1, BLOCK), place


# Where values and the column of ones stand among an id's traits: key, value, one, query and own push.
VALUES = slice(SIZE, 2 * SIZE + 1)


@dataclass
class AttentionModel:
    """The traits of every id, how values push the mix, and the distributions."""

    start: int
    traits: np.ndarray
    push: np.ndarray
    experts: np.ndarray

    def chances(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The probability of each target after its input, for a run of blocks without its first.

        Sums stand in a column of ones beside the values.  A blank place reads the
        last row of each table, whose value and one are zero, so it weighs nothing.
        """
        traits = self.traits.take(inputs.ravel(), 0, mode="wrap")
        seen, here = windows(traits, 1)[0], traits[BLOCK:].reshape(-1, BLOCK, traits.shape[1])
        heed = powers(seen[..., :SIZE] @ turned(here[..., VALUES.stop:VALUES.stop + SIZE]))
        heed *= SEEN
        context = (heed.swapaxes(1, 2) @ seen[..., VALUES]).reshape(-1, SIZE + 1)
        push = (context[:, :-1] / np.maximum(context[:, -1:], np.float32(1e-30))) @ self.push
        push += traits[BLOCK:, VALUES.stop + SIZE:]
        push = powers(push)
        whole = row_sums(push)
        push *= self.experts.take(targets.ravel(), 0)
        return (row_sums(push) / whole).reshape(targets.shape)

    def log10(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log10 probability of every token of texts laid end to end."""
        inputs, place = lay_blocks(ids, sizes, self.start)
        targets = np.zeros(inputs.size, np.int64)
        targets[place] = ids
        targets = targets.reshape(inputs.shape)
        chances = np.ones(inputs.shape, np.float32)
        for at in range(1, len(inputs), STEP_BLOCKS):
            some = slice(at, at + STEP_BLOCKS)
            chances[some] = self.chances(inputs[at - 1:at + STEP_BLOCKS], targets[some])
        return np.log10(chances.ravel()[place])


class Fit:
    """A model in training: the attention's weights and the distributions they mix."""

    def __init__(self, weights: dict[str, np.ndarray], experts: np.ndarray, start: int):
        self.weights = {name: w.copy() for name, w in weights.items()}
        self.experts, self.start, self.step = experts, start, 0
        self.moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in weights.items()}
        # How often each distribution is held to have made each token.
        self.gathered = np.zeros_like(experts)
        # The step that last met each id.
        self.met = np.zeros(len(experts), np.int64)

    def learn(self, ids: np.ndarray, sizes: np.ndarray, batch: int = 1024) -> None:
        """One pass over texts laid end to end, in a mixed order, with the distributions as they are."""
        inputs, targets, runs = lay_targets(ids, sizes, self.start)
        order = np.random.default_rng(0).permutation(runs)
        for at in range(0, len(order), batch // RUN):
            self.climb(inputs, targets, order[at:at + batch // RUN])

    def climb(self, inputs: np.ndarray, targets: np.ndarray, runs: np.ndarray) -> None:
        """One gradient step on the runs of blocks that start at ``runs``, whose expected counts are gathered."""
        seen = inputs[runs[:, None] + np.arange(-1, RUN)].reshape(len(runs), -1)
        wanted = targets[runs[:, None] + np.arange(RUN)].reshape(len(runs), -1)
        # Per place what its id is to change by, and beside it the blame for the id as the token that came next.
        found = np.zeros((len(runs), seen.shape[1] + 1, SIZE + EXPERTS), np.float32)
        slopes = {name: np.zeros_like(w) for name, w in self.weights.items() if name != "embed"}
        # A few runs at a time stay in the processor's cache.
        for at in range(0, len(runs), STEP_RUNS):
            some = slice(at, at + STEP_RUNS)
            self.find_slopes(seen[some], wanted[some], found[some, :-1, :SIZE], found[some, BLOCK + 1:, SIZE:], slopes)
        # A token that came next is the id of the next place, except where its text or the run ends.
        ids = np.concatenate([seen, wanted[:, -1:]], 1)
        ids[:, BLOCK + 1:] = np.maximum(ids[:, BLOCK + 1:], wanted)
        rows, sums = summed_rows(ids.ravel(), found.reshape(-1, SIZE + EXPERTS))
        self.gathered[rows] += sums[:, SIZE:]
        slopes["embed"] = sums[:, :SIZE]
        share = np.float32(1 / max(np.count_nonzero(wanted >= 0), 1))
        self.step += 1
        for name, slope in slopes.items():
            slope *= share
            first, second = self.moments[name]
            if name == "embed":
                # Ids that the blocks lack stay as they are, so an id's step is taken whole when it is met.
                second[rows] *= np.float32(0.99) ** (self.step - self.met[rows])[:, None]
                self.met[rows] = self.step
                second[rows] += np.float32(0.01) * slope * slope
                fade, second = 0, second[rows]
            else:
                first *= np.float32(0.9)
                first += np.float32(0.1) * slope
                second *= np.float32(0.99)
                second += np.float32(0.01) * slope * slope
                fade, slope = 0.9 ** self.step, first
            stride = np.sqrt(second)
            stride *= np.float32((1 - 0.99 ** self.step) ** -0.5)
            stride += np.float32(1e-8)
            np.divide(slope, stride, out=stride)
            stride *= np.float32(RATE / (1 - fade))
            self.weights[name][rows if name == "embed" else slice(None)] += stride

    def find_slopes(self, seen: np.ndarray, wanted: np.ndarray, to_x: np.ndarray, blame: np.ndarray,
                    slopes: dict[str, np.ndarray]) -> None:
        """Fill in ``to_x`` and ``blame`` and add to ``slopes`` for runs of blocks, each with the block before it."""
        weights, scale = self.weights, np.float32(SIZE ** -0.5)
        x = weights["embed"].take(seen, 0, mode="wrap")
        here = x[:, BLOCK:].reshape(-1, SIZE)
        x = x.reshape(-1, SIZE)
        q, k = here @ (weights["query"] * scale), x @ weights["key"]
        # Sums stand in a column of ones beside the values; blank places have neither, so they weigh nothing.
        v = np.ones((len(x), SIZE + 1), np.float32)
        np.matmul(x, weights["value"], out=v[:, :-1])
        blank = (seen.ravel() < 0).nonzero()[0]
        v[blank] = 0
        q_blocks, k_seen, v_seen = q.reshape(len(seen), RUN, BLOCK, SIZE), windows(k, len(seen)), windows(v, len(seen))
        heed = powers(k_seen @ turned(q_blocks))
        heed *= SEEN
        context = (heed.swapaxes(2, 3) @ v_seen).reshape(-1, SIZE + 1)
        weight = 1 / np.maximum(context[:, -1:], np.float32(1e-30))
        context = context[:, :-1] * weight
        mix = here @ weights["own"]
        mix += context @ weights["push"]
        mix = powers(mix)
        made = self.experts.take(wanted.ravel(), 0, mode="wrap")
        made *= mix
        counts = (wanted.reshape(-1, 1) >= 0).astype(np.float32)
        made *= counts / row_sums(made)
        blame[:] = made.reshape(blame.shape)
        mix *= counts / row_sums(mix)
        slope = np.subtract(made, mix, out=mix)
        # The last column takes each place's mean slope off its scores' slopes.
        to_context = np.empty((len(context), SIZE + 1), np.float32)
        np.matmul(slope, turned(weights["push"]), out=to_context[:, :-1])
        to_context[:, -1:] = -row_sums(to_context[:, :-1] * context)
        to_context *= weight
        to_context = to_context.reshape(len(seen), RUN, BLOCK, SIZE + 1)
        to_scores = v_seen @ turned(to_context)
        to_scores *= heed
        to_q = (to_scores.swapaxes(2, 3) @ k_seen).reshape(-1, SIZE)
        to_q *= scale
        to_k = folded(to_scores @ q_blocks)
        to_v = folded(heed @ to_context[..., :-1])
        to_v[blank] = 0
        whole = to_k @ turned(weights["key"])
        whole += to_v @ turned(weights["value"])
        to_x[:] = whole.reshape(to_x.shape)
        whole = to_q @ turned(weights["query"])
        whole += slope @ turned(weights["own"])
        to_x[:, BLOCK:] += whole.reshape(len(seen), -1, SIZE)
        for name, slope in (("query", here.T @ to_q), ("key", x.T @ to_k), ("value", x.T @ to_v),
                            ("own", here.T @ slope), ("push", context.T @ slope)):
            slopes[name] += slope

    def sums(self, tokens: int) -> np.ndarray:
        """What was learned from ``tokens`` tokens, as one row of numbers that may be added to others."""
        return np.concatenate([[tokens], self.gathered.ravel(), *(w.ravel() * float(tokens) for w in self.weights.values())])

    def merged(self, sums: np.ndarray) -> Fit:
        """The fit that added ``sums`` of its continuations give: mean weights, and distributions from all counts."""
        tokens, at = sums[0], 1 + self.experts.size
        counts = sums[1:at].reshape(self.experts.shape)
        weights = {}
        for name, w in self.weights.items():
            weights[name] = (sums[at:at + w.size] / tokens).reshape(w.shape).astype(np.float32)
            at += w.size
        return Fit(weights, renewed(counts, smoothed(counts.sum(1))), self.start)

    def model(self) -> AttentionModel:
        weights, x = self.weights, self.weights["embed"]
        value = np.hstack([x @ weights["value"], np.ones((len(x), 1), np.float32)])
        value[-1] = 0  # the last id ends texts, so nothing ever follows it
        traits = np.hstack([x @ weights["key"], value, x @ weights["query"] * np.float32(SIZE ** -0.5), x @ weights["own"]])
        return AttentionModel(self.start, traits, weights["push"], self.experts)


def lay_targets(ids: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in blocks to learn from: (inputs, the token after each or -1, where runs of blocks start)."""
    inputs, place = lay_blocks(ids, sizes, start)
    targets = np.full(inputs.size, -1)
    targets[place] = ids
    runs = np.arange(1, len(inputs), RUN)
    more = (0, 1 + RUN * len(runs) - len(inputs)), (0, 0)
    return np.pad(inputs, more, constant_values=-1), np.pad(targets.reshape(inputs.shape), more, constant_values=-1), runs


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Each token's share of all tokens, none of them zero."""
    return (counts + 0.05) / (counts.sum() + 0.05 * len(counts))


def renewed(gathered: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """The distributions that the expected counts give."""
    fresh = gathered + 5 * plain[:, None]
    return (fresh / fresh.sum(0)).astype(np.float32)


def start_fit(ids: np.ndarray, sizes: np.ndarray, vocabulary: int, start: int, epochs: int = 5,
              batch: int = 256) -> Fit:
    """Fit a new model to texts laid end to end; ``vocabulary`` bounds the ids."""
    draw = np.random.default_rng(0)
    inputs, targets, runs = lay_targets(ids, sizes, start)
    weights = {"embed": draw.normal(0, 0.3, (vocabulary, SIZE))}
    weights |= {name: draw.normal(0, 0.3, (SIZE, SIZE)) for name in ("query", "key", "value")}
    weights |= {name: draw.normal(0, 0.3, (SIZE, EXPERTS)) for name in ("own", "push")}
    plain = smoothed(np.bincount(ids, minlength=vocabulary))
    experts = plain[:, None] * np.exp(draw.normal(0, 0.7, (vocabulary, EXPERTS)))
    fit = Fit({name: w.astype(np.float32) for name, w in weights.items()},
              (experts / experts.sum(0)).astype(np.float32), start)
    for _ in range(epochs):
        order = draw.permutation(runs)
        fit.gathered[:] = 0
        for number, at in enumerate(range(0, len(order), batch // RUN)):
            fit.climb(inputs, targets, order[at:at + batch // RUN])
            if number % 40 == 39 or at + batch // RUN >= len(order):
                fit.experts = renewed(fit.gathered, plain)
                fit.gathered *= 0.7
    return fit


def summed_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different places that ``at`` names, and for each the sum of its ``rows``; -1 names none."""
    # Short numbers are sorted by their digits, without comparisons.
    order = np.argsort(at.astype(np.uint16) if at.max() < (1 << 16) - 1 else at, kind="stable")
    order = order[at[order] >= 0]
    at = at[order]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    sizes = np.diff(np.append(first, len(at)))
    rows = rows.take(order, 0)
    sums = rows.take(first, 0)
    # Most places have few rows: the second of each are added at once, then the third, and so on.
    few = np.flatnonzero((sizes > 1) & (sizes <= 16))
    for nth in range(1, 16):
        few = few[sizes[few] > nth]
        sums[few] += rows.take(first[few] + nth, 0)
    many = np.flatnonzero(sizes > 16)
    for place, start, size in zip(many.tolist(), first[many].tolist(), sizes[many].tolist()):
        np.add.reduce(rows[start:start + size], 0, out=sums[place])
    return at[first], sums
