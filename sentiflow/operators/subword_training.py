"""Learning byte-pair-encoding merges from a table of pre-tokens, many merges a pass.

A pass counts all symbol pairs and takes the most frequent ones.  Words are cut between any two
symbols that are no such pair, and equal pieces are added up over all words.  Every occurrence of
a frequent pair lies within a piece, so merges can be made one after the other on these few
pieces, with an index from each pair to the pieces that hold it.  Pairs across a cut stay unseen,
but a merge never makes one that is more frequent than the pair it came from.  The pass ends when
an unseen pair might come first; all words are then rewritten, and the next pass counts anew.

The number of pieces is checked before they leave the executors; if there are too many, the pass
takes fewer pairs.  The merges equal those of counting all pairs again after each merge.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.subword import PAD, UNK, characters, join_pair
from sentiflow.sources.storage import stored_once

VOCAB_TARGET = 30_000
#: Most pairs and pieces of a pass.
PAIRS, PIECES = 20_000, 50_000

Pair = tuple[str, str]


def cut_word(symbols: list[str], frequent: set[Pair]) -> Iterator[list[str]]:
    """The longest pieces of a word in which all neighbours are frequent pairs."""
    start = 0
    for end in range(1, len(symbols) + 1):
        if end == len(symbols) or (symbols[end - 1], symbols[end]) not in frequent:
            if end - start > 1:
                yield symbols[start:end]
            start = end


class Pieces:
    """Pieces of words with their occurrences, and the current count of every pair in them."""

    def __init__(self, pieces: Iterable[tuple[list[str], int]]):
        self.symbols, self.occurrences = map(list, zip(*pieces, strict=True))
        self.counts: dict[Pair, int] = defaultdict(int)
        self.holders: dict[Pair, set[int]] = defaultdict(set)
        self.pairs_of: dict[str, set[Pair]] = defaultdict(set)
        for i in range(len(self.symbols)):
            self._count(i, 1)
        self.heap = [(-n, *pair) for pair, n in self.counts.items()]
        heapq.heapify(self.heap)

    def _count(self, i: int, sign: int) -> set[Pair]:
        pairs = list(zip(self.symbols[i], self.symbols[i][1:], strict=False))
        for pair in pairs:
            self.counts[pair] += sign * self.occurrences[i]
            if sign > 0:
                self.holders[pair].add(i)
                for symbol in pair:
                    self.pairs_of[symbol].add(pair)
            else:
                self.holders[pair].discard(i)
        return set(pairs)

    def first(self) -> tuple[Pair, int] | None:
        """The most frequent pair, the smallest of equals."""
        while self.heap:
            count, left, right = self.heap[0]
            if count and self.counts[left, right] == -count:
                return (left, right), -count
            heapq.heappop(self.heap)
        return None

    def merge(self, pair: Pair) -> set[Pair]:
        """Join the pair everywhere; returns the pairs whose count may have changed."""
        changed = set()
        for i in list(self.holders[pair]):
            changed |= self._count(i, -1)
            self.symbols[i] = join_pair(self.symbols[i], pair)
            changed |= self._count(i, 1)
        for p in changed:
            heapq.heappush(self.heap, (-self.counts[p], *p))
        return changed


class Unseen:
    """Tells whether a pair across a cut might come before the next pair of the pieces.

    ``most`` is the greatest count of a pair that was cut; of the pairs with that count, those up
    to ``last`` were not.  A symbol that merges make in several ways can follow on several cut
    pairs, so their counts may add up; ``starts`` and ``ends`` hold the symbols of the beginning of
    the pass that a symbol can start or end with.
    """

    def __init__(self, most: int, last: Pair | None):
        self.most, self.last = most, last
        self.starts: dict[str, set[str]] = {}
        self.ends: dict[str, set[str]] = {}
        self.ways, self.unsure, self.unsure_count = [1, 1], set(), 0
        self.least_made: str | None = None

    def may_precede(self, pair: Pair, count: int) -> bool:
        if not self.most:
            return False
        if self.unsure:
            return count <= self.unsure_count + self.ways[0] * self.ways[1] * self.most
        if count != self.most:
            return count < self.most
        return self.last is None or pair > self.last or (self.least_made is not None and pair[0] >= self.least_made)

    def follow(self, pair: Pair, known: bool, changed: set[Pair], pieces: Pieces) -> None:
        """Take note of a merge; ``known`` says whether the vocabulary had the joined symbol."""
        if not self.most:
            return
        joined = pair[0] + pair[1]
        self.least_made = min(joined, self.least_made or joined)
        for side, (symbols, part) in enumerate(((self.starts, pair[0]), (self.ends, pair[1]))):
            before = symbols.get(joined, {joined}) if known else set()
            symbols[joined] = before | symbols.get(part, {part})
            self.ways[side] = max(self.ways[side], len(symbols[joined]))
        if len(self.starts[joined]) > 1 or len(self.ends[joined]) > 1:
            self.unsure.add(joined)
            changed = changed | pieces.pairs_of[joined]
        for p in changed:
            if p[0] in self.unsure or p[1] in self.unsure:
                self.unsure_count = max(self.unsure_count, pieces.counts[p])


def next_merges(pieces: Pieces, unseen: Unseen, vocabulary: dict[str, int], target: int) -> list[tuple[str, str, int]]:
    """The merges that the pieces settle, in order, with the count of each pair; their symbols join
    the vocabulary until it has ``target`` entries.  The first pair is always settled."""
    merges: list[tuple[str, str, int]] = []
    while len(vocabulary) < target and (first := pieces.first()):
        pair, count = first
        if merges and unseen.may_precede(pair, count):
            break
        joined = pair[0] + pair[1]
        unseen.follow(pair, joined in vocabulary, pieces.merge(pair), pieces)
        vocabulary.setdefault(joined, len(vocabulary))
        merges.append((*pair, count))
    return merges


def rewrite_word(symbols: list[str], merges: list[Pair], places: dict[Pair, list[int]]) -> list[str]:
    """A word after ``merges``, one after the other; ``places`` says where in them each pair stands."""
    done = -1
    while later := [at for p in zip(symbols, symbols[1:], strict=False) for at in places.get(p, ()) if at > done]:
        done = min(later)
        symbols = join_pair(symbols, merges[done])
    return symbols


def _pair_counts(words: DataFrame) -> DataFrame:
    n = F.size("symbols") - 1
    pairs = F.arrays_zip(F.slice("symbols", 1, n).alias("left"), F.slice("symbols", 2, n).alias("right"))
    return words.select("occurrences", F.inline(pairs)).groupBy("left", "right").agg(F.sum("occurrences").alias("n"))


def _pieces(words: DataFrame, frequent: set[Pair]) -> DataFrame:
    """Distinct pieces of all words with their occurrences."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p, n) for s, n in zip(batch["symbols"], batch["occurrences"], strict=True) for p in cut_word(list(s), frequent)]
            yield pd.DataFrame(rows, columns=["symbols", "occurrences"])
    return words.mapInPandas(run, words.schema).groupBy("symbols").agg(F.sum("occurrences").alias("occurrences"))


def _rewritten(words: DataFrame, merges: list[Pair]) -> DataFrame:
    places: dict[Pair, list[int]] = defaultdict(list)
    for i, pair in enumerate(merges):
        places[pair].append(i)
    places = dict(places)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(symbols=[rewrite_word(list(s), merges, places) for s in batch["symbols"]])
    return words.mapInPandas(run, words.schema).filter(F.size("symbols") > 1)


def train_bpe(counts: DataFrame, target: int = VOCAB_TARGET, most_pairs: int = PAIRS,
              most_pieces: int = PIECES) -> tuple[list[str], list[tuple[int, str, str, int]]]:
    """Learn merges from distinct ``pretoken`` and ``occurrences`` until the vocabulary has
    ``target`` entries or no pair is left.

    Returns the vocabulary (special tokens, characters in code-point order, then merged symbols)
    and the merges as (rank, left, right, count).  The driver holds at most ``most_pairs`` pairs and
    ``most_pieces`` pieces, whatever the corpus.
    """
    split = counts.select(characters(F.col("pretoken")).alias("symbols"), "occurrences")
    chars = [r[0] for r in split.select(F.explode("symbols").alias("c")).distinct().orderBy("c").collect()]
    vocabulary = {token: i for i, token in enumerate(dict.fromkeys([PAD, UNK, *chars]))}
    words = stored_once(split.filter(F.size("symbols") > 1), "subword_words")
    merges: list[tuple[str, str, int]] = []
    while len(vocabulary) < target:
        ranked = _pair_counts(words).orderBy(F.desc("n"), "left", "right").limit(most_pairs + 1).collect()
        if not ranked:
            break
        taken = min(len(ranked), most_pairs)
        while True:
            frequent = {(r["left"], r["right"]) for r in ranked[:taken]}
            pieces = _pieces(words, frequent).limit(most_pieces + 1).collect()
            if len(pieces) <= most_pieces or taken == 1:
                break
            taken = max(1, taken // 4)
        most = ranked[taken]["n"] if taken < len(ranked) else 0
        last = ranked[taken - 1]
        unseen = Unseen(most, (last["left"], last["right"]) if last["n"] == most else None)
        new = next_merges(Pieces((r["symbols"], r["occurrences"]) for r in pieces), unseen, vocabulary, target)
        merges += new
        if len(vocabulary) < target:
            words = stored_once(_rewritten(words, [(a, b) for a, b, _ in new]), "subword_words")
    return list(vocabulary), [(i, *merge) for i, merge in enumerate(merges, 1)]
