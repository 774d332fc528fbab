"""Secret scans on credentials made up for the test; none of them is real."""

import base64
import gzip
import io
import random
import re
import tarfile
import textwrap
import tracemalloc
import zlib
from urllib.parse import quote

from quarry.llm.secret_scan import _inner, _Layer, _Piece, find_secrets, redact, redact_documents, scan_documents

KEY = "AKIA" + "MADEUPFORTEST1234"


def plain(text):
    """The three patterns as they are stated, by their longest matches."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_secrets_in_the_text_itself():
    text = f"é token: secret: abcdefghijkl {KEY} 0123456789abcdef0 AKIASHORT Api_Key = 'made.up_for-test' password=AKIAAKIA{KEY}"
    found = find_secrets(text)
    assert [(s.start, ("assign", "access", "hex").index(s.kind), s.end) for s in found if s.depth == 0] == plain(text)


def test_random_texts_by_the_stated_patterns():
    rng = random.Random(5)
    parts = ["password", "Secret", "api_key", "apikey", "token", "=", ": ", '"', "'", " ", "AKIA", "AKIAX", "0a1b2c3d", "deadbeef", "é", "\n", "Q7_x.-/+", "é=ABCDEFGHIJKLM"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert [(s.start, ("assign", "access", "hex").index(s.kind), s.end) for s in find_secrets(text) if s.depth == 0] == plain(text)


def test_base64_behind_other_characters():
    for secret in (f"password={KEY}".encode(), gzip.compress(f"password={KEY}".encode()), zlib.compress(f"password={KEY}".encode())):
        for pack in (base64.b64encode, base64.urlsafe_b64encode):
            part = pack(secret).decode()
            for before in ("https://h.example/cb/", "a_", "ab-", "x/yz/", "key_"):
                text = f"see {before}{part} there"
                found = [s for s in find_secrets(text) if s.kind == "access"]
                assert found and KEY not in redact(text, found), (before, part)
    assert redact("password=&quot;madeupfortest&quot;", find_secrets("password=&quot;madeupfortest&quot;")) != "password=&quot;madeupfortest&quot;"


def test_large_packed_layers_are_searched_in_bounded_memory():
    pack, parts = zlib.compressobj(), []
    for _ in range(20):
        parts.append(pack.compress(b"nothing here " * 80_000))
    text = base64.b64encode(b"".join([*parts, pack.compress(f" password={KEY}".encode()), pack.flush()])).decode()
    tracemalloc.start()
    found = find_secrets(f"a {text} b")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {("assign", 2, 2 + len(text)), ("access", 2, 2 + len(text))} <= {(s.kind, s.start, s.end) for s in found}
    assert peak < 16 << 20


def test_nested_layers():
    secret = f"password={KEY}"
    layers = {
        "url": quote(quote(secret)),
        "every letter": "".join(f"%{b:02x}" for b in secret.encode()),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in secret),
        "references": "".join(f"&#{ord(c)};" for c in secret),
        "base64": base64.b64encode(secret.encode()).decode(),
        "packed": base64.urlsafe_b64encode(gzip.compress(gzip.compress(secret.encode()))).decode(),
        "mixed": quote(base64.b64encode("".join(f"\\u{ord(c):04x}" for c in secret).encode()).decode()),
    }
    for name, part in layers.items():
        text = f"before ü {part} after"
        found = [s for s in find_secrets(text) if s.kind == "access"]
        assert found, name
        start = text.index(part)
        assert all(start <= s.start < s.end <= start + len(part) for s in found), name


def test_repeated_parts_are_found_at_each_place():
    part = base64.b64encode(f"password={KEY}".encode()).decode()
    text = f"first {part} second {part} third %41 {part}"
    places = [m.start() for m in re.finditer(re.escape(part), text)]
    assert [s.start for s in find_secrets(text) if s.kind == "access"] == places
    assert redact(text, find_secrets(text)) == "first [secret] second [secret] third %41 [secret]"


def test_layers_that_are_not_all_text():
    files = io.BytesIO()
    with tarfile.open(fileobj=files, mode="w:gz") as archive:
        content = f"password={KEY}\n".encode()
        entry = tarfile.TarInfo("settings")
        entry.size = len(content)
        archive.addfile(entry, io.BytesIO(content))
    for data in (files.getvalue(), f"café {KEY} ".encode("latin-1"), bytes(range(256)) + KEY.encode()):
        part = base64.b64encode(data).decode()
        assert redact(f"before {part} after", find_secrets(f"before {part} after")) == "before [secret] after"


def test_wrapped_base64():
    rng = random.Random(1)
    filler = "".join(chr(rng.randint(0x400, 0x44F)) for _ in range(300))
    for end, width in (("\n", 76), ("\r\n    ", 64), ("\n", 70)):
        for data in (gzip.compress(f"{filler} {KEY} {filler}".encode()), *(f"{'é' * k} {KEY} {'.' * 80}".encode() for k in range(15, 45))):
            part = end.join(textwrap.wrap(base64.b64encode(data).decode(), width))
            text = f"before:{end}{part}\nand after"
            found = [s for s in find_secrets(text) if s.kind == "access"]
            assert found
            lines = text[found[0].start : found[0].end]
            assert lines in part and text[found[0].start - 1].isspace() and text[found[0].end].isspace()
            assert lines == part or data[:2] != b"\x1f\x8b"


def test_equal_lines_that_are_not_one_part():
    parts = [base64.urlsafe_b64encode(f"{k} {KEY}".encode()).decode().rstrip("=") for k in range(10, 14)]
    text = "\n".join(parts)
    assert {(text.index(part), text.index(part) + len(part)) for part in parts} <= {(s.start, s.end) for s in find_secrets(text)}
    narrow = textwrap.fill(base64.b64encode(gzip.compress(f"{KEY} {random.Random(1).random()}".encode())).decode(), 40)
    assert redact(f"{'word' * 20}\n{narrow}", find_secrets(f"{'word' * 20}\n{narrow}")).endswith("word\n[secret]")


def test_every_stream_of_packed_data():
    filler = random.Random(1).randbytes(50_000)
    first, second = f"password={KEY[:15]}", f"{KEY[15:]} token=madeupfortest"
    for pack in (gzip.compress, zlib.compress):
        data = pack(filler) + pack(b"") + pack(first.encode()) + pack(second.encode()) + b" api_key=alsomadeupfortest"
        text = base64.b64encode(data).decode()
        layers = list(_inner(_Layer(text, [_Piece(len(text), 0, len(text), True)], 0)))
        assert sum(layer.text.endswith(f"{first}{second} api_key=alsomadeupfortest") for layer in layers) == 1
        assert {s.kind for s in find_secrets(text)} == {"assign", "access"}


def test_encoding_that_leads_back_to_itself_ends():
    assert find_secrets("%25" * 50 + "41" + "A" * 400) == []


def test_tables(spark):
    schema = "doc_id bigint, text string, n_chars bigint, spans string"
    rows = [(1, None, None, "x"), (2, "", 0, None), (3, f"a {KEY} b", 25, ""), (3, f"a {KEY} b", 25, ""), (4, "word " * 40_000, 7, "")]
    docs = spark.createDataFrame(rows, schema)
    scanned = sorted((r.doc_id, len(r.spans), r.redacted) for r in scan_documents(docs).collect())
    assert scanned == [(1, 0, None), (2, 0, None), (3, 1, "a [secret] b"), (3, 1, "a [secret] b"), (4, 0, None)]
    clean = redact_documents(docs)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.n_chars) for r in clean.collect() if r.text) == [(3, 12), (3, 12), (4, 7)]
    assert scan_documents(docs.limit(0)).count() == redact_documents(docs.limit(0)).count() == 0
