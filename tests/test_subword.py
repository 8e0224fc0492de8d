"""BPE training against a naive version written here that counts all pairs again after each
merge, on small corpora built in the test."""

import collections
import random

import pytest

from sentiflow.operators.subword import UNK, encoder, pretoken_counts
from sentiflow.operators.subword_training import Pieces, Unseen, cut_word, next_merges, rewrite_word, train_bpe

# Made-up sentences with accents, symbols and repeated words.
SENTENCES = ["Hola, mañana!! lo hago", "the cat sat on the mat", "the hat", "ÉTÉ été ete...", "aaa aaaa a_b 12 12",
             "cats and hats and mats", None, "   "]


def naive_bpe(counts, target):
    words = {w: list(w) for w in counts}
    vocab = {"[PAD]", "[UNK]"} | {c for w in counts for c in w}
    merges = []
    while len(vocab) < target:
        pc = collections.Counter()
        for w, s in words.items():
            for a, b in zip(s, s[1:]):
                pc[(a, b)] += counts[w]
        if not pc:
            break
        (a, b), n = min(pc.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
        merges.append((len(merges) + 1, a, b, n))
        for w, s in words.items():
            out, i = [], 0
            while i < len(s):
                if i + 1 < len(s) and s[i] == a and s[i + 1] == b:
                    out.append(a + b)
                    i += 2
                else:
                    out.append(s[i])
                    i += 1
            words[w] = out
        vocab.add(a + b)
    return merges


def _counts(spark):
    df = spark.createDataFrame([(s,) for s in SENTENCES], "sentence string")
    return pretoken_counts(df)


def test_pretokens(spark):
    got = {r["pretoken"]: r["occurrences"] for r in _counts(spark).collect()}
    assert got["ete"] == 3 and got["manana"] == 1 and got["!!"] == 1 and got["..."] == 1
    assert got["a_b"] == 1 and got["12"] == 2 and got[","] == 1
    assert not any(" " in k for k in got)


@pytest.mark.parametrize("target, limits", [(40, {}), (30000, {}), (30000, {"most_pairs": 9, "most_pieces": 6})])
def test_merges_equal_naive_ones(spark, target, limits):
    counts = _counts(spark)
    expected = naive_bpe({r["pretoken"]: r["occurrences"] for r in counts.collect()}, target)
    vocab, merges = train_bpe(counts, target, **limits)
    assert merges == expected
    assert vocab[:2] == ["[PAD]", "[UNK]"] and len(set(vocab)) == len(vocab) <= target


def test_empty_corpus(spark):
    assert train_bpe(_counts(spark).limit(0)) == (["[PAD]", "[UNK]"], [])


def passes(counts, target, most_pairs):
    """Merges of each pass over words held here instead of in a table."""
    words = {w: list(w) for w in counts}
    vocabulary = dict.fromkeys(["[PAD]", "[UNK]", *{c for w in counts for c in w}], 0)
    while len(vocabulary) < target:
        pairs = collections.Counter()
        for w, s in words.items():
            for p in zip(s, s[1:]):
                pairs[p] += counts[w]
        ranked = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))
        if not ranked:
            break
        frequent = dict(ranked[:most_pairs])
        most = ranked[most_pairs][1] if most_pairs < len(ranked) else 0
        last, n = ranked[:most_pairs][-1]
        pieces = Pieces((p, counts[w]) for w, s in words.items() for p in cut_word(s, frequent.keys()))
        new = next_merges(pieces, Unseen(most, last if n == most else None), vocabulary, target)
        yield new
        places = collections.defaultdict(list)
        for i, (a, b, _) in enumerate(new):
            places[a, b].append(i)
        words = {w: rewrite_word(s, [m[:2] for m in new], places) for w, s in words.items()}


def test_cut_words_settle_the_same_merges():
    """Words of few letters, with many ties and symbols that merges make in several ways."""
    rng, batches, merged = random.Random(5), 0, 0
    for _ in range(400):
        letters, top = "abcde"[:rng.randint(2, 5)], rng.choice([1, 3, 50, 1000])
        counts = {"".join(rng.choices(letters, k=rng.randint(1, 9))): rng.randint(1, top) for _ in range(rng.randint(1, 25))}
        expected, target = naive_bpe(counts, 60), 60
        found = list(passes(counts, target, rng.choice([1, 2, 4, 8, 16, 99])))
        assert [m for new in found for m in new] == [m[1:] for m in expected]
        batches, merged = batches + len(found), merged + len(expected)
    assert merged > 1.5 * batches


def test_encoder_unknown_and_ranks():
    enc = encoder({("t", "h"): 0, ("th", "e"): 1}, {"t", "h", "e"})
    assert enc("the") == ["the"]
    assert enc("thé") == ["th", UNK]
    assert enc("x") == [UNK]


def test_fold_accents_law(spark):
    df = spark.createDataFrame([("Café ÉCOLE",), ("cafe ecole",)], "t string")
    rows = pretoken_counts(df, "t").orderBy("pretoken").collect()
    assert [(r["pretoken"], r["occurrences"]) for r in rows] == [("cafe", 2), ("ecole", 2)]
