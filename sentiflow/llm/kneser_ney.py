"""Word triple language model with interpolated modified Kneser-Ney smoothing.

Triples of two words and the token after them are counted by Spark: tasks count what they read, and
each range of contexts is merged by one task, which stores it in the shared folder.  The distinct
triples give the counts of pairs, and the distinct pairs those of single tokens.
Texts are scored range by range too: their triples are shuffled to the range that holds their context,
so that each part of the model is read by one task, and the sums are brought back together by batch.
Ranges sort by the middle word first, so a task also finds its pairs side by side.
Frequent words are numbered, most frequent first, so that what is shuffled and stored of them is small;
all other words go by their hash.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.subwords import batches_of_texts
from sentiflow.llm.words import PRIME, hash_words, mixed, text_words
from sentiflow.sources.storage import file_system, run_folder

#: Words are keys of 48 bits; these stand for nothing, the start and the end of a text.
NOTHING, BEGIN, STOP = np.uint64(0), np.uint64(1), np.uint64(2)
#: Numbers below this are those of frequent words, learned from every eighth text.  They change how
#: words are written, not what is counted.
COMMON = 1 << 20
SAMPLED = 8
#: A frequent word's key is its number times this odd factor, which spreads keys over all ranges.
KEY_BITS = np.uint64((1 << 48) - 1)
SPREAD = np.uint64(0x9E3779B97F4B)
GATHER = np.uint64(pow(int(SPREAD), -1, 1 << 48))
#: Leading bits of a context's hash that choose the range of it and of what it begins.
RANGE_BITS = 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of text whose triples are packed together.
BATCH_BYTES = 16 << 20
#: Bytes of text cut into words at a time: words as strings take many times the room of their places.
CUT_BYTES = 2 << 20
#: Triples whose hashes are worked out at a time.
BLOCK = 1 << 18
LOW = np.uint64(0xFFFFFFFF)
TRIPLE_ROWS = "range int, words binary, earlier binary, before binary, token binary, counts binary"
#: Columns of pairs that hold words.
WORD_COLUMNS = ("before", "token")
#: Files of a range of counts: gaps between contexts, tokens after each, and these with their counts.
COUNT_PARTS = {"gap": "<u8", "size": "<u4", "token": "<u4", "count": "<u4"}


def word_numbers(keys: np.ndarray) -> np.ndarray:
    """Numbers below ``COMMON`` for frequent words, of 48 bits for others."""
    with np.errstate(over="ignore"):
        return keys * GATHER & KEY_BITS


def word_keys(numbers: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return numbers * SPREAD & KEY_BITS


def _lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of 48 bits of the distinct words, the word at each place, and the text of each place."""
    hashes, codes, owner, words_before, texts_before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0, 0
    for part in batches_of_texts([pa.record_batch({"text": texts})], CUT_BYTES):
        words, places, text = text_words(pc.ascii_lower(part.column("text").cast(pa.large_string())))
        hashes.append(np.maximum(hash_words(words) >> np.uint64(16), np.uint64(3)))
        codes.append((places + words_before).astype(np.int32))
        owner.append((text + texts_before).astype(np.int32))
        words_before, texts_before = words_before + len(words), texts_before + part.num_rows
    distinct, same = np.unique(np.concatenate(hashes), return_inverse=True)
    return distinct, same.astype(np.int32)[np.concatenate(codes)], np.concatenate(owner)


def text_triples(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of words; then for every token, ends of texts included, the places there of the two
    before it and its own, and its text.  ``folder`` holds the list of frequent words."""
    hashes, codes, owner = _lower_words(texts)
    common, keys = _common_words(folder)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    hashes = np.concatenate([[NOTHING, BEGIN, STOP], np.where(common[at] == hashes, keys[at], hashes)])
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(cuts) + 1)
    before = np.insert(codes + 3, cuts[:-1], int(BEGIN))
    earlier = np.where(before == int(BEGIN), int(NOTHING), np.roll(before, 1))
    return hashes.astype(np.uint64), earlier, before, np.insert(codes + 3, cuts[1:], int(STOP)), owner


def triple_contexts(earlier: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of 56 bits for two words that stand before a token; they sort by the latter's first."""
    with np.errstate(over="ignore"):
        return (before >> np.uint64(32) << np.uint64(40)) | (mixed(mixed(earlier) * PRIME + before) >> np.uint64(24))


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hashes of a context and the token after it that sort by the range of the context."""
    low = 64 - RANGE_BITS
    with np.errstate(over="ignore"):
        return (before >> np.uint64(48 - RANGE_BITS) << np.uint64(low)) | (mixed(before * PRIME + token) >> np.uint64(RANGE_BITS))


def _range_starts(lead: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range starts in sorted leading bits."""
    return np.searchsorted(lead * np.uint64(ranges) >> np.uint64(RANGE_BITS), np.arange(ranges + 1))


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with their bytes kept apart by weight, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return zstandard.compress(np.ascontiguousarray(planes.T).tobytes(), 1)


def _numbers(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_words(numbers: np.ndarray, *places: np.ndarray) -> list[bytes]:
    """The numbers of rare words that are used, and what each of ``places`` finds among ``numbers``, as
    numbers of frequent words and places of rare ones."""
    columns = [numbers[column] for column in places]
    own = [np.flatnonzero(column >= COMMON) for column in columns]
    rare, codes = np.unique(np.concatenate([c[o] for c, o in zip(columns, own, strict=True)]), return_inverse=True)
    columns, start = [column.astype("<u4") for column in columns], 0
    for column, at in zip(columns, own, strict=True):
        column[at] = codes[start:start + len(at)] + COMMON
        start += len(at)
    return [_planes(np.diff(rare, prepend=np.uint64(0))), *(_planes(column) for column in columns)]


def _unpack_words(rare: bytes, *columns: bytes) -> list[np.ndarray]:
    rare = np.cumsum(_numbers(rare, "<u8"), dtype=np.uint64)
    columns = [_numbers(column, "<u4").astype(np.uint64) for column in columns]
    for column in columns:
        own = column >= COMMON
        column[own] = rare[column[own] - np.uint64(COMMON)]
    return [word_keys(column) for column in columns]


def _pack(values: np.ndarray) -> bytes:
    """Values as the distinct ones and the place of each among them."""
    distinct, codes = np.unique(values, return_inverse=True)
    distinct = _planes(distinct)
    return len(distinct).to_bytes(8, "little") + distinct + _planes(codes.astype("<u4"))


def _unpack(data: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return _numbers(data[8:end], "<u8")[_numbers(data[end:], "<u4")]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each, and the sum of its counts."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else order
    return keys[order[first]], order[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _rows(context: np.ndarray, ranges: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Columns in sorted order of ``context``, one row for each range of it."""
    starts = _range_starts(context >> np.uint64(48 - RANGE_BITS), ranges)
    parts = [(r, slice(a, b)) for r, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)) if b > a]
    columns = {name: word_numbers(values) if name in WORD_COLUMNS else values for name, values in columns.items()}
    return pa.record_batch({"range": pa.array([r for r, _ in parts], pa.int32()), **{
        name: pa.array([_pack(values[s]) for _, s in parts], pa.binary()) for name, values in columns.items()}})


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    columns = {name: np.concatenate([_unpack(b) for b in table[name].to_pylist()]) for name in names}
    return [word_keys(values) if name in WORD_COLUMNS else values for name, values in columns.items()]


def _with_files(rows: pa.RecordBatch, table: pa.Table, name: str, sizes: list[int]) -> pa.Table:
    """``rows`` for the next lower order, and one that tells where this range of ``table`` is stored."""
    own = pa.record_batch({"range": table["range"][:1].combine_chunks(), **{
        c: pa.array([None], pa.binary()) for c in rows.schema.names[1:]}})
    return pa.Table.from_batches([rows, own]).append_column(
        "name", pa.array([None] * rows.num_rows + [name], pa.string())).append_column(
        "sizes", pa.array([None] * rows.num_rows + [sizes], pa.list_(pa.int64())))


def _save(folder: str, name: str, arrays: dict[str, np.ndarray | bytes]) -> str:
    """Arrays as files; the name carries the attempt, so repeated tasks do not meet."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{name}-{TaskContext.get().taskAttemptId()}"
    for part, array in arrays.items():
        with store.open_output_stream(f"{root}/{name}-{part}", compression=None) as sink:
            sink.write(array if isinstance(array, bytes) else np.ascontiguousarray(array).tobytes() or b"\0")
    return name


def _read(folder: str, name: str) -> bytes:
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{name}", compression=None) as source:
        return source.read()


@functools.lru_cache(2)
def _common_words(folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the frequent words and the key of each."""
    hashes = np.frombuffer(_read(folder, "common"), "<u8")
    order = np.argsort(hashes)
    return hashes[order], word_keys(order.astype(np.uint64))


@functools.lru_cache(4096)
def _mapped(folder: str, name: str, kind: str, size: int) -> np.ndarray:
    store, root = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", kind, "r", shape=(size,)) if size else np.zeros(0, kind)
    with store.open_input_file(f"{root}/{name}") as source:
        return np.frombuffer(source.read_buffer(size * np.dtype(kind).itemsize), kind)


def discounts(histogram: np.ndarray) -> np.ndarray:
    """Discount of counts 0, 1, 2 and from 3 on, from how many entries have counts 1 to 4."""
    n1, n2, n3, n4 = np.maximum(histogram, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.85])])


def _histogram(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


class CountRange:
    """Stored counts of tokens after contexts (one word or two) that lie in one range."""

    def __init__(self, folder: str, name: str):
        gaps, sizes, tokens, counts = (_numbers(_read(folder, f"{name}-{part}"), kind) for part, kind in COUNT_PARTS.items())
        self.contexts, place = np.cumsum(gaps, dtype=np.uint64), np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        self.keys, self.counts = place << np.uint64(32) | tokens, counts
        self.stats = [np.bincount(place.astype(np.int64), values, len(sizes)) for values in (
            counts, counts == 1, counts == 2, counts > 2)]

    @staticmethod
    def save(folder: str, name: str, contexts: np.ndarray, keys: np.ndarray, counts: np.ndarray,
             **more: np.ndarray) -> str:
        sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(contexts))
        parts = np.diff(contexts, prepend=np.uint64(0)), sizes, keys & LOW, counts
        return _save(folder, name, {part: _planes(values.astype(kind)) for (part, kind), values in zip(
            COUNT_PARTS.items(), parts, strict=True)} | more)

    def after(self, discount: np.ndarray, context: np.ndarray, token: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of each token after its context; ``lower`` is that of the next lower order."""
        place = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        known = self.contexts[place] == context
        keys = place.astype(np.uint64) << np.uint64(32) | word_numbers(token) & LOW
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        count = np.where(known & (self.keys[at] == keys), self.counts[at], 0) if len(self.keys) else np.zeros(len(keys), int)
        total, *kinds = (np.where(known, values[place], 0) for values in self.stats)
        return _interpolated(count, total, kinds, discount, lower)


@functools.lru_cache(8)
def _opened(folder: str, name: str) -> CountRange:
    """Neighbouring contexts of triples ask for the same pairs."""
    return CountRange(folder, name)


def _interpolated(count: np.ndarray, total: np.ndarray, kinds: list[np.ndarray], discount: np.ndarray,
                  lower: np.ndarray) -> np.ndarray:
    taken = sum(d * k for d, k in zip(discount[1:], kinds, strict=True))
    spare = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
    return (count - discount[np.minimum(count, 3)]) / np.maximum(total, 1) + spare * lower


class TripleModel:
    """What workers need to open the stored arrays, and the model's totals."""

    def __init__(self, folder: str, triples: dict[int, tuple], pairs: dict[int, tuple], words: dict[int, tuple], ranges: int,
                 bounds: np.ndarray):
        self.folder, self.triples, self.pairs, self.words, self.ranges = folder, triples, pairs, words, ranges
        self.bounds = bounds
        self.triple_discount = discounts(np.array([t[1] for t in triples.values()] or [[0] * 4], np.int64).sum(0))
        stats = np.array([p[2] for p in pairs.values()] or [[0] * 6], np.int64).sum(0)
        self.pair_discount, self.tokens, self.begun = discounts(stats[:4]), int(stats[4]), int(stats[5])
        endings = np.array([w[2] for w in words.values()] or [[0] * 6], np.int64).sum(0)
        self.ending_discount, self.distinct, self.endings = discounts(endings[:4]), int(endings[4]), int(endings[5])
        kinds = np.array([endings[0], endings[1], endings[4] - endings[0] - endings[1]], float)
        #: Share of the lowest order that is spread evenly over known tokens and one unknown.
        self.even = (kinds @ self.ending_discount[1:] / self.endings if self.endings else 1.0) / (self.distinct + 1)

    def _find(self, files: dict[int, tuple], key: str, values: dict[str, str], words: np.ndarray) -> dict[str, np.ndarray]:
        """Stored values of sorted ``words``; 0 where a word is unknown."""
        out = {v: np.zeros(len(words), kind) for v, kind in values.items()}
        starts = _range_starts(words >> np.uint64(48 - RANGE_BITS), self.ranges)
        for r, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            if a == b or r not in files or not files[r][1]:
                continue
            name, size = files[r][:2]
            stored = _mapped(self.folder, f"{name}-{key}", "<u8", size)
            at = np.minimum(np.searchsorted(stored, words[a:b]), size - 1)
            known = stored[at] == words[a:b]
            for v, kind in values.items():
                out[v][a:b] = np.where(known, _mapped(self.folder, f"{name}-{v}", kind, size)[at], 0)
        return out

    def _after_word(self, context: np.ndarray, token: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of each token after one word, these in order; ``lower`` is that of the token alone."""
        starts, chance = _range_starts(context >> np.uint64(48 - RANGE_BITS), self.ranges), lower.copy()
        for r in np.flatnonzero(np.diff(starts)).tolist():
            if r in self.pairs:
                own = slice(starts[r], starts[r + 1])
                chance[own] = _opened(self.folder, self.pairs[r][0]).after(self.pair_discount, context[own], token[own], lower[own])
        return chance

    def by_words(self, hashes: np.ndarray, token: np.ndarray, owner: np.ndarray, texts: int) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and the log10 probability by single tokens."""
        words, place = np.unique(hashes, return_inverse=True)
        single = self._find(self.pairs, "word", {"single": "<i8"}, words)["single"]
        single = np.where(words == STOP, self.begun, single)[place]
        base = np.log10((single + 1) / (self.tokens + self.distinct + 1))
        return {"n_tokens": np.bincount(owner, minlength=texts).astype(np.int64),
                "n_known": np.bincount(owner, (single > 0)[token], texts).astype(np.int64),
                "base_score": np.bincount(owner, base[token], texts)}

    def by_triples(self, triples: CountRange | None, earlier: np.ndarray, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Log10 probabilities of tokens whose contexts lie in the range of ``triples``."""
        context = triple_contexts(earlier, before)
        # in order of the word before, then of contexts, so that searches follow the stored order
        order = np.argsort(before << np.uint64(16) | _leads(context) & np.uint64(0xFFFF))
        context, before, token = context[order], before[order], token[order]
        words, place = np.unique(token, return_inverse=True)
        ending = self._find(self.words, "ending", {"ways": "<u4"}, words)["ways"]
        lowest = (ending - self.ending_discount[np.minimum(ending, 3)]) / max(self.endings, 1) + self.even
        chance = self._after_word(before, token, lowest[place])
        if triples:
            chance = triples.after(self.triple_discount, context, token, chance)
        logs = np.empty(len(order))
        logs[order] = np.log10(chance)
        return logs


def _leads(context: np.ndarray) -> np.ndarray:
    """Leading 32 bits of a triple's context, by which ranges are cut."""
    return context >> np.uint64(24)


def _save_common_words(docs: DataFrame, folder: str, working: str) -> None:
    """Store the hashes of frequent words, most frequent first; the place of each is its number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (batch.take(pa.array(np.arange(0, batch.num_rows, SAMPLED))) for batch in batches)
        for batch in batches_of_texts(some, BATCH_BYTES):
            hashes, codes, _ = _lower_words(batch.column("text"))
            yield pa.record_batch({"word": hashes.astype(np.int64), "n": np.bincount(codes, minlength=len(hashes))})
    words = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = _stored(words.filter("n > 0").withColumn("size", F.floor(4 * F.log2("n"))), f"{working}/words")
    room, least = COMMON - 1, None
    for size, held in sorted(words.groupBy("size").count().collect(), reverse=True):
        room -= held
        if room < 0:
            break
        least = size
    common = words.filter(F.col("size") >= (float("inf") if least is None else least)).orderBy(F.desc("n"), "word").select("word").toArrow()["word"].to_numpy()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/common", compression=None) as sink:
        sink.write(np.concatenate([[NOTHING], common.astype(np.uint64)]).astype("<u8").tobytes())


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written and read back; what was shuffled for it is removed at once, not when memory runs short."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _range_bounds(docs: DataFrame, ranges: int, folder: str) -> np.ndarray:
    """Where to cut contexts into ranges of like size, judged by a few texts of every record batch.
    A frequent word's contexts may take several ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts([batch.slice(0, 20)], 1 << 20):
                hashes, earlier, before, _, _ = text_triples(part.column("text"), folder)
                leads = _leads(triple_contexts(hashes[earlier], hashes[before]))
                yield pa.record_batch({"lead": leads[::len(leads) // 1000 + 1].astype(np.int64)})
                break
    leads = np.sort([r.lead for r in docs.select("text").mapInArrow(run, "lead long").collect()]).astype(np.uint64)
    return leads[np.arange(1, ranges) * len(leads) // ranges] if len(leads) else leads


def _triple_rows(bounds: np.ndarray, hashes: np.ndarray, *columns: np.ndarray) -> dict[str, pa.Array]:
    """Rows of ``columns`` (places of the three words, and maybe the text), packed by range of the context.
    Without texts, equal rows are one with their number."""
    total, with_texts = len(columns[0]), len(columns) > 3
    keys = np.empty(total, np.min_scalar_type(len(bounds)) if with_texts else np.uint64)
    for at in (slice(i, i + BLOCK) for i in range(0, total, BLOCK)):
        context = triple_contexts(hashes[columns[0][at]], hashes[columns[1][at]])
        with np.errstate(over="ignore"):
            keys[at] = np.searchsorted(bounds, _leads(context), "right") if with_texts else (
                _leads(context) << np.uint64(32) | mixed(context * PRIME + hashes[columns[2][at]]) >> np.uint64(32))
    order = np.argsort(keys, kind="stable" if with_texts else None)
    keys = keys[order]
    if with_texts:  # rows stay in the order of texts, which takes less room
        counts, edges = np.ones(total, "<u4"), np.searchsorted(keys, np.arange(len(bounds) + 2))
    else:
        first = np.ones(total, bool)
        first[1:] = False
        for column in columns:
            own = column[order]
            first[1:] |= own[1:] != own[:-1]
        first = np.flatnonzero(first)
        order, counts = order[first], np.diff(first, append=total).astype("<u4")
        edges = [0, *np.searchsorted(keys[first] >> np.uint64(32), bounds), len(order)]
    parts = [(r, slice(a, b)) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    numbers = word_numbers(hashes)
    packed = [[*_pack_words(numbers, *(c[order[s]] for c in columns[:3])), _planes(counts[s]),
               *(_planes(c[order[s]].astype("<u4")) for c in columns[3:])] for _, s in parts]
    names = ["words", "earlier", "before", "token", "counts", "owner"][:len(packed[0])]
    return {"range": pa.array([r for r, _ in parts], pa.int32()), **{
        name: pa.array(values, pa.binary()) for name, values in zip(names, zip(*packed, strict=True), strict=True)}}


def _counted(docs: DataFrame, bounds: np.ndarray, folder: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_texts(batches, BATCH_BYTES):
            yield pa.record_batch(_triple_rows(bounds, *text_triples(batch.column("text"), folder)[:4]))
    return docs.select("text").mapInArrow(run, TRIPLE_ROWS)


def train(docs: DataFrame) -> TripleModel:
    """Count all of ``text`` and store the model in the shared folder."""
    spark = docs.sparkSession
    folder = run_folder(spark, "triple_model")
    ranges = min(1 << RANGE_BITS, 4 * docs.rdd.getNumPartitions())
    working = run_folder(spark, "ngram_counts")
    _save_common_words(docs, folder, working)
    bounds = _range_bounds(docs, ranges, folder)

    def merge_triples(table: pa.Table) -> pa.Table:
        rows = [_unpack_words(*row.values()) for row in table.select(["words", "earlier", "before", "token"]).to_pylist()]
        earlier, before, token = (np.concatenate(column) for column in zip(*rows, strict=True))
        counts = np.concatenate([_numbers(c, "<u4") for c in table["counts"].to_pylist()]).astype(np.int64)
        contexts, place = np.unique(triple_contexts(earlier, before), return_inverse=True)
        keys, at, counts = _summed(place.astype(np.uint64) << np.uint64(32) | word_numbers(token) & LOW, counts)
        before, token, inner = before[at], token[at], earlier[at] != NOTHING
        name = CountRange.save(folder, f"triples-{table['range'][0].as_py()}", contexts, keys[inner], counts[inner])
        # a pair counts once for each word before it; nothing stands before the first pair of a text
        pairs = pair_keys(before, token)
        _, at, ways = _summed(pairs, np.where(inner, 1, counts))
        singles = _summed(pairs, counts)[2]
        order = np.argsort(before[at], kind="stable")
        at = at[order]
        rows = _rows(before[at], ranges, before=before[at], token=token[at], ways=ways[order], counts=singles[order])
        return _with_files(rows, table, name, _histogram(counts[inner]).tolist())

    def merge_pairs(table: pa.Table) -> pa.Table:
        before, token, ways, counts = _columns(table, "before", "token", "ways", "counts")
        words, place = np.unique(before, return_inverse=True)
        single = np.bincount(place, counts, len(words)).astype("<i8")
        keys, at, ways = _summed(place.astype(np.uint64) << np.uint64(32) | word_numbers(token) & LOW, ways.astype(np.int64))
        name = CountRange.save(folder, f"pairs-{table['range'][0].as_py()}", words, keys, ways, word=words, single=single)
        ends, endings = np.unique(token[at], return_counts=True)
        return _with_files(_rows(ends, ranges, token=ends, ways=endings), table, name, [
            len(words), *_histogram(ways).tolist(), int(single.sum()), int(single[words == BEGIN].sum())])

    def merge_endings(table: pa.Table) -> pa.Table:
        ends, ways = _columns(table, "token", "ways")
        ends, _, ways = _summed(ends, ways.astype(np.int64))
        name = _save(folder, f"words-{table['range'][0].as_py()}", {"ending": ends, "ways": ways.astype("<u4")})
        sizes = [len(ends), *_histogram(ways).tolist(), len(ends), int(ways.sum())]
        return pa.table({"range": table["range"][:1].combine_chunks(), "name": [name], "sizes": pa.array([sizes], pa.list_(pa.int64()))})

    files = "name string, sizes array<long>"
    triples = _stored(_counted(docs, bounds, folder).groupBy("range").applyInArrow(
        merge_triples, f"range int, before binary, token binary, ways binary, counts binary, {files}"), f"{working}/triples")
    pairs = _stored(triples.filter("name IS NULL").drop("name", "sizes").groupBy("range").applyInArrow(
        merge_pairs, f"range int, token binary, ways binary, {files}"), f"{working}/pairs")
    endings = pairs.filter("name IS NULL").drop("name", "sizes").groupBy("range").applyInArrow(
        merge_endings, f"range int, {files}").collect()
    names = [merged.filter("name IS NOT NULL").select("range", "name", "sizes").collect() for merged in (triples, pairs)]
    store, path = file_system(spark, working)
    store.delete(path, True)
    return TripleModel(folder, {r.range: (r.name, r.sizes) for r in names[0]},
                       {r.range: (r.name, r.sizes[0], r.sizes[1:]) for r in names[1]},
                       {r.range: (r.name, r.sizes[0], r.sizes[1:]) for r in endings}, ranges, bounds)


def _packed_texts(docs: DataFrame, model: TripleModel) -> DataFrame:
    """The triples of each batch of texts by range, and one row with all that is known of the batch itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches_of_texts(batches, BATCH_BYTES)):
            hashes, earlier, before, token, owner = text_triples(batch.column("text"), model.folder)
            number = (TaskContext.get().partitionId() << 32) + n
            rest = batch.drop_columns(["text"])
            for name, values in model.by_words(hashes, token, owner, batch.num_rows).items():
                rest = rest.append_column(name, pa.array(values))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rest.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(rest)
            rows = _triple_rows(model.bounds, hashes, earlier, before, token, owner)
            count = len(rows["range"])
            yield pa.record_batch({"batch": pa.array([number] * count, pa.int64()), **rows, "rest": pa.nulls(count, pa.binary())})
            yield pa.record_batch({"batch": pa.array([number], pa.int64()), "range": pa.array([n % model.ranges], pa.int32()), **{
                name: pa.nulls(1, pa.binary()) for name in list(rows)[1:]}, "rest": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
    return docs.mapInArrow(run, f"batch long, {TRIPLE_ROWS}, owner binary, rest binary")


def score_texts(docs: DataFrame, model: TripleModel) -> DataFrame:
    """The rows of ``docs`` without ``text``, with the scores of each whole text (null: empty), which
    replace columns of the same names."""
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")

    def score_range(table: pa.Table) -> pa.Table:
        """Sums over the triples of one range, for each text of each batch."""
        number = table["range"][0].as_py()
        triples = CountRange(model.folder, model.triples[number][0]) if number in model.triples else None
        out, waiting, size = [], [], 0

        def settle() -> None:
            logs = model.by_triples(triples, *(np.concatenate([w[1][i] for w in waiting]) for i in range(3)))
            for (batch, words, counts, owner), end in zip(waiting, np.cumsum([len(w[2]) for w in waiting]), strict=True):
                texts, place = np.unique(owner, return_inverse=True)
                sums = np.bincount(place, logs[end - len(counts):end] * counts)
                out.append((batch, _planes(texts), sums.astype("<f8").tobytes(), None))
            waiting.clear()

        for row in table.drop_columns(["range"]).to_batches(max_chunksize=16):
            for r in row.to_pylist():
                if r["rest"] is not None:
                    out.append((r["batch"], None, None, r["rest"]))
                    continue
                words = _unpack_words(r["words"], r["earlier"], r["before"], r["token"])
                waiting.append((r["batch"], words, _numbers(r["counts"], "<u4"), _numbers(r["owner"], "<u4")))
                size += len(words[0])
                if size >= 1 << 20:
                    settle()
                    size = 0
        if waiting:
            settle()
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(
            (("batch", pa.int64()), ("owner", pa.binary()), ("sums", pa.binary()), ("rest", pa.binary())), zip(*out, strict=True), strict=True)})

    def gather(table: pa.Table) -> pa.Table:
        """The rows of one batch with their sums over all ranges."""
        rest = next(r for r in table["rest"].to_pylist() if r is not None)
        texts = pa.ipc.open_stream(rest).read_all()
        score = np.zeros(texts.num_rows)
        for owner, sums in zip(table["owner"].to_pylist(), table["sums"].to_pylist(), strict=True):
            if owner is not None:
                score[_numbers(owner, "<u4")] += np.frombuffer(sums, "<f8")
        return texts.append_column("score", pa.array(score))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    sums = _packed_texts(docs, model).groupBy("range").applyInArrow(score_range, "batch long, owner binary, sums binary, rest binary")
    return sums.groupBy("batch").applyInArrow(
        gather, f"{kept}, n_tokens long, n_known long, base_score double, score double")


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents by a model of the six sevenths of them that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    return score_texts(docs.withColumn("held_out", held_out), model).withColumn("train_tokens", F.lit(model.tokens))
