"""Collinear chaining and alignment of seed matches between two texts, for use on executors.

An anchor ``(x, y)`` marks a seed starting at word ``x`` of one text and word ``y`` of the other. The form ``(x, y, n)``
represents a run of ``n`` seeds at consecutive word offsets in both texts.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice, pairwise, product
from typing import NamedTuple

Anchor = tuple[int, ...]
# A position in an alignment: the word offset in each text and the cumulative edit count.
_AlignmentPosition = tuple[int, int, int]


class Alignment(NamedTuple):
    """An alignment of words ``start:end`` to source words ``source_start:source_end``, with its edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree that returns the maximum entry below a given rank in logarithmic time."""

    def __init__(self, size: int) -> None:
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def store(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._tree) and entry > self._tree[node]:
            self._tree[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        best = self._tree[0]
        while rank:
            best = max(best, self._tree[rank])
            rank &= rank - 1
        return best


def chain_anchors(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Group anchors, which must be strictly increasing in ``x``, into collinear chains, highest score first.

    A chain scores ``2 * max_gap`` per seed, with a gap penalty of 1 per word between adjacent seeds in either text.
    The penalty separates into one term per anchor, so the best predecessor is a prefix maximum over ``y``.
    """
    spans = [(x, y, n[0] - 1 if n else 0) for x, y, *n in anchors]
    y_ends = sorted({y + n_extra for _, y, n_extra in spans})
    tree = _MaxFenwickTree(len(y_ends))
    scores = []
    predecessors = []
    for i, (x, y, n_extra) in enumerate(spans):
        prefix_max, predecessor = tree.best_below(bisect_left(y_ends, y))
        inherited_score = prefix_max - x - y
        scores.append(
            2 * max_gap * (1 + n_extra) - 2 * n_extra + max(inherited_score, 0)
        )
        predecessors.append(predecessor if inherited_score > 0 else -1)
        tree.store(
            bisect_left(y_ends, y + n_extra), (scores[-1] + x + y + 2 * n_extra, i)
        )

    unassigned = set(range(len(anchors)))
    for i in sorted(unassigned, key=lambda i: -scores[i]):
        chain = []
        while i in unassigned:
            unassigned.remove(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align_chain(
    a: list,
    b: list,
    chain: Sequence[Anchor],
    seed_length: int,
    min_words: int,
    min_identity_pct: int,
) -> Iterator[Alignment]:
    """Yield passages along an ``(x, y, n)`` chain that meet ``min_words`` (counted in ``a``) and ``min_identity_pct``.

    Gaps are aligned exactly, and both ends are extended to their best score. The longest spans that meet the thresholds
    are yielded. If there are none, extensions that lower the score but end on a matching word are also considered.
    """

    def score(position: _AlignmentPosition) -> int:
        return (100 - min_identity_pct) * position[0] - 100 * position[2]

    def make_alignment(start: _AlignmentPosition, end: _AlignmentPosition) -> Alignment:
        return Alignment(start[0], end[0], start[1], end[1], end[2] - start[2])

    # Prefilter on shared bigrams: each edit breaks at most two.
    edit_budget = min_words * (100 - min_identity_pct) // 100
    if _count_shared_ngrams(a, b, 2) < min_words - 1 - 2 * (edit_budget + 1):
        return

    gaps = (
        (a[x + n - 1 : x1], b[y + n - 1 : y1])
        for (x, y, n), (x1, y1, _) in pairwise(chain)
    )
    cum_edits = list(
        accumulate((edit_distance(*gap, sum(map(len, gap))) for gap in gaps), initial=0)
    )
    starts = [(x, y, edits) for (x, y, _), edits in zip(chain, cum_edits)]
    ends = [
        (x + n - 1 + seed_length, y + n - 1 + seed_length, edits)
        for (x, y, n), edits in zip(chain, cum_edits)
    ]

    (x0, y0, _), (x1, y1, total_edits) = starts[0], ends[-1]
    meets_thresholds = x1 - x0 >= min_words and score(ends[-1]) >= score(starts[0])

    def find_extensions(flank_a: list, flank_b: list) -> Iterable[_AlignmentPosition]:
        """Find extensions. A qualifying chain only needs those that improve its score, which require a matching run."""
        min_run = max(min_identity_pct // max(100 - min_identity_pct, 1), 1)
        can_skip = (
            meets_thresholds
            and flank_a[:1] != flank_b[:1]
            and not _count_shared_ngrams(flank_a, flank_b, min_run)
        )
        return (
            [(0, 0, 0)]
            if can_skip
            else _extend_alignment(flank_a, flank_b, min_identity_pct, edit_budget)
        )

    left_extensions = [
        (x0 - x, y0 - y, -n) for x, y, n in find_extensions(a[:x0][::-1], b[:y0][::-1])
    ]
    right_extensions = [
        (x1 + x, y1 + y, total_edits + n) for x, y, n in find_extensions(a[x1:], b[y1:])
    ]
    starts[0], ends[-1] = min(reversed(left_extensions), key=score), max(
        reversed(right_extensions), key=score
    )

    suffix_min_costs = list(accumulate((-score(end) for end in reversed(ends)), min))[
        ::-1
    ]
    last_covered = -1
    for i, start in enumerate(starts):
        end_index = bisect_right(suffix_min_costs, -score(start)) - 1
        if last_covered < i <= end_index and ends[end_index][0] - start[0] >= min_words:
            yield make_alignment(start, ends[end_index])
            last_covered = end_index
    if last_covered < 0:
        spans = [
            *product(left_extensions, [*ends, *right_extensions]),
            *product(starts, right_extensions),
        ]
        candidates = [
            (score(end) - score(start), start, end)
            for start, end in spans
            if end[0] - start[0] >= min_words
        ]
        if candidates and (best := max(candidates))[0] >= 0:
            yield make_alignment(*best[1:])


def edit_distance(a: list, b: list, max_edits: int) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or None if it exceeds ``max_edits``."""
    if a == b:
        return 0
    wavefronts = enumerate(islice(_wavefronts(a, b), max_edits + 1))
    return next(
        (
            edits
            for edits, wavefront in wavefronts
            if wavefront.get(len(b) - len(a)) == len(a)
        ),
        None,
    )


def _count_shared_ngrams(a: list, b: list, size: int) -> int:
    """Count the n-grams of length ``size`` in ``a`` that also occur in ``b``."""
    ngrams_a, ngrams_b = (
        zip(*(words[offset:] for offset in range(size))) for words in (a, b)
    )
    return sum(map(set(ngrams_b).__contains__, ngrams_a))


def _extend_alignment(
    a: list, b: list, min_identity_pct: int, edit_budget: int
) -> Iterator[_AlignmentPosition]:
    """For each edit count, yield the longest aligned prefixes that are empty or end on a matching word.

    The search stops ``edit_budget`` edits past the best-scoring extension, the most that a short passage allows.
    """
    best_score = best_edits = 0
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        matches = [
            (x, x + diag)
            for diag, x in wavefront.items()
            if min(x, x + diag) > 0 and a[x - 1] == b[x + diag - 1]
        ]
        if matches or not edits:
            x, y = max(matches, default=(0, 0))
            yield x, y, edits
            if (score := (100 - min_identity_pct) * x - 100 * edits) >= best_score:
                best_score, best_edits = score, edits
        if edits - best_edits >= edit_budget:
            return


def _wavefronts(a: list, b: list) -> Iterator[dict[int, int]]:
    """For each edit count from 0, yield the furthest offset ``x`` reached in ``a`` on each diagonal ``y - x``."""
    wavefront, len_a, len_b = {0: 0}, len(a), len(b)
    while wavefront:
        for diag, x in wavefront.items():
            while x < len_a and x + diag < len_b and a[x] == b[x + diag]:
                x += 1
            wavefront[diag] = x
        yield wavefront
        prev_wavefront, wavefront = wavefront, {}
        for diag, x in prev_wavefront.items():
            for new_diag, new_x in ((diag, x + 1), (diag - 1, x + 1), (diag + 1, x)):
                if (
                    wavefront.get(new_diag, -1) < new_x <= len_a
                    and new_x + new_diag <= len_b
                ):
                    wavefront[new_diag] = new_x
