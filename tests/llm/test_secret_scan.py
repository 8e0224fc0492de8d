"""All credentials here are made up for the test."""
import base64
import bz2
import gzip
import hashlib
import re
import tracemalloc
import urllib.parse
import zlib

import pytest

from sentiflow.llm.secret_scan import all_spans, find_secrets, redact, redact_secrets, written

SECRET = 'password = "hunter2hunter2"'


def slow_base(text):
    """The patterns as stated, without shortcuts."""
    found = []
    rules = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              re.I | re.A, lambda m: len(m[2]) >= 6),
             (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)]
    for kind, (pattern, flags, keep) in enumerate(rules):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, flags) if keep(m)]
    return sorted(found)


TEXTS = ["", "plain words", SECRET, "Secret: token = abcdefgh", "secret: abc token: abcdefg", "AKIA" + "Q7" * 9,
         "AKIAAKIA" + "X" * 13, "é " + "0123456789abcdef" * 3 + " passwd:x", "API_KEY='zz.zz.zz' ſecret=abcdefgh",
         "toKen=abcdefgh " * 3]


def test_open_spans_equal_the_plain_rules():
    for text in TEXTS:
        assert all_spans(text)[0] == slow_base(text), text


def test_layers_are_unwrapped_to_the_end():
    one = base64.b64encode(SECRET.encode()).decode()
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    nested = urllib.parse.quote(base64.b64encode(("x " + packed + " y").encode()).decode(), safe="")
    escaped = "".join(f"\\u{ord(c):04x}" for c in SECRET)
    for wrapped in (one, packed, nested, escaped, urllib.parse.quote(SECRET)):
        text = f"é before {wrapped} after"
        base, every = all_spans(text)
        assert base == []
        assert every and all(9 <= a < b <= 9 + len(wrapped) for a, _, b in every), wrapped
    assert all_spans("token%3Dabc%64efgh ok")[1] == [(0, 0, 18)]


def test_large_unpacked_data_and_repeats():
    big = base64.b64encode(gzip.compress(b"x" * 9_000_000 + SECRET.encode())).decode()
    assert all_spans(big)[1] == [(0, 0, len(big.rstrip("=")) + big.count("="))]
    assert all_spans("%41" * 50_000)[1] == []


@pytest.mark.parametrize("bad, run", [
    ("%E9", "".join(f"%{b:02X}" for b in SECRET.encode())), ("%ff%FE", "".join(f"%{b:02x}" for b in SECRET.encode())),
    (r"\ud83d", "".join(f"\\u{ord(c):04x}" for c in SECRET)), (r"\udc00", "".join(f"\\u{ord(c):04x}" for c in SECRET))])
def test_undecodable_escapes_hide_nothing(bad, run):
    for text in (bad + run, run + bad, bad + run + bad):
        assert all_spans(f"a {text} b")[1] == [(2, 0, 2 + len(text))]
        assert "[secret]" in redact(text) and run[-9:] not in redact(text)


def test_small_texts_that_unpack_to_large_ones_take_little_memory():
    size = 300_000_000
    packer, zeros = zlib.compressobj(9), b" " * 10_000_000
    packed = b"".join(packer.compress(zeros) for _ in range(size // len(zeros))) + packer.compress(SECRET.encode()) + packer.flush()
    text = base64.b64encode(packed).decode()
    tracemalloc.start()
    found = all_spans(text)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1 and len(text) < 500_000 and peak < 150_000_000


def test_every_place_of_a_repeated_encoded_secret_is_found():
    one = base64.b64encode(SECRET.encode()).decode()
    nested = base64.b64encode(f"x {one} y".encode()).decode()
    for wrapped in (one, nested):
        text, size = f"a {wrapped} b {wrapped} c", len(wrapped)
        assert all_spans(text)[1] == [(2, 0, 2 + size), (5 + size, 0, 5 + 2 * size)]
        assert redact(text) == "a [secret] b [secret] c"


@pytest.mark.parametrize("data", [
    b"\xef\xbb\xbf" + SECRET.encode(), f"a\u200d {SECRET}".encode(), b"\0" + SECRET.encode(), b"caf\xe9 " + SECRET.encode(),
    SECRET.encode("utf-16"), SECRET.encode("utf-16-be"), gzip.compress(SECRET.encode("utf-16")), gzip.compress(SECRET.encode()),
    bz2.compress(SECRET.encode()), zlib.compress(SECRET.encode())])
def test_encoded_secrets_among_other_bytes_and_after_paths(data):
    for encode in (base64.b64encode, base64.urlsafe_b64encode):
        one = encode(data).decode()
        for before in ("", "/", "a/", "/a/", "/files/", "/files/x-y_z/"):
            for after in ("", " end") if one.endswith("=") else ("", " end", "/more", "-x"):
                assert all_spans(f"é {before}{one}{after}")[1][:1] == [
                    (2, 0, 2 + len(before + one + after.replace(" end", "")))], (before, after)
        bare = one.rstrip("=")
        assert all_spans(f"/files/{bare}/more")[1] == [(0, 0, len(bare) + 12)]


def test_redaction_leaves_the_rest():
    assert redact(f"a {SECRET} b") == 'a [secret]" b'
    assert redact("clean text") == "clean text"


def test_table(documents):
    rows = find_secrets(documents([(1, SECRET), (2, None), (None, ""), (1, SECRET)])).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r.doc_id or 0, r.n_assign, r.spans) for r in rows) == [
        (0, 0, ""), (1, 1, "assign:0:26"), (1, 1, "assign:0:26"), (2, 0, "")]
    assert {r.base_sha256 for r in rows if not r.n_assign} == {empty}
    assert written([(0, 0, 26)]) == "assign:0:26"
    table = documents([(1, SECRET), (2, None)])
    out = redact_secrets(table)
    assert out.columns == table.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in out.collect()) == [(1, '[secret]"', 9), (2, None, None)]
