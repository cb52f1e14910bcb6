"""Secrets, languages, vector search and archives. All secrets here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regflow.llm.language_id import predict, train, with_known_language
from regflow.llm.secret_scan import KINDS, find_secrets, may_hold_secrets, scan_secrets
from regflow.llm.topk_search import best_scores, contenders, top_k
from regflow.llm.warc_bundles import BUNDLE_SCHEMA, read_bundles, read_record, seek_table, write_bundles
from tests.llm.rows import documents


def spans(text):
    return [(KINDS[k], text[a:b]) for a, k, b in find_secrets(text)]


def asn1(tag, *content):
    body = b"".join(content)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


PRIVATE_KEY = asn1(0x30, asn1(2, b"\0"), asn1(0x30, asn1(6, b"\x2a\x03"), asn1(5)), asn1(4, bytes(range(200))))


def test_patterns_drop_short_values_without_searching_inside_them():
    assert spans("é PassWord : 'abcdefgh' x") == [("assign", "PassWord : 'abcdefgh")]
    assert spans('secret: token="abcdefghijk"') == []
    assert spans("AKIA" + "B" * 12 + " AKIAB") == [("access", "AKIA" + "B" * 12)]
    assert spans("z" + "a1" * 16) == [("hex", "a1" * 16)]
    assert find_secrets(None) == find_secrets("") == []
    assert spans("paſſword=abcdefgh1") == []


def test_only_real_structures_are_confirmed():
    encoded = base64.b64encode(PRIVATE_KEY).decode()
    assert ("key", encoded) in spans(f"see {encoded} there")
    assert ("key", PRIVATE_KEY.hex()) in spans(PRIVATE_KEY.hex())
    assert spans(f"see {PRIVATE_KEY.hex().upper()}.") == [("key", PRIVATE_KEY.hex().upper())]
    damaged = base64.b64encode(PRIVATE_KEY[:-1]).decode()
    assert all(kind != "key" for kind, _ in spans(f"see {damaged} there"))
    armoured = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64)) + "\n-----END PRIVATE KEY-----"
    assert ("key", armoured) in spans(armoured)

    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2ln"
    assert spans(f"({signed})") == [("signed", signed)]
    assert spans(f"{part({'a': 1})}.{part({})}.c2ln") == []


def test_armoured_keys_in_other_written_forms():
    def block(label, data, header=""):
        encoded = base64.b64encode(data).decode()
        lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
        return "\n".join([f"-----BEGIN {label}PRIVATE KEY-----", *header.splitlines(), *lines, f"-----END {label}PRIVATE KEY-----"])

    # Made up for the test: no cipher text and no vector comes from a real key.
    cipher = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,000102030405060708090A0B0C0D0E0F\n\n"
    encrypted = asn1(0x30, asn1(0x30, asn1(6, b"\x2a\x03"), asn1(0x30, asn1(4, b"salt"))), asn1(4, bytes(range(160))))
    keys = [block("", PRIVATE_KEY), block("RSA ", bytes(range(160)), cipher), block("ENCRYPTED ", encrypted)]
    for key in keys:
        quoted = '"' + '\\n" +\n    "'.join(key.split("\n")) + '"'
        forms = [key, key.replace("\n", "\r\n"), key.replace("\n", " "), json.dumps(key)[1:-1], json.dumps(json.dumps(key))[3:-3], quoted[1:-1]]
        forms.append(json.dumps(key)[1:-1].replace("/", "\\/"))
        for form in forms:
            assert ("key", form) in spans(f"KEY='{form}'"), form
    assert ("key", base64.b64encode(encrypted).decode()) in spans(base64.b64encode(encrypted).decode())
    digest = asn1(0x30, asn1(0x30, asn1(6, b"\x2a\x03"), asn1(5)), asn1(4, bytes(32)))
    for text in (block("RSA ", bytes(range(161)), cipher), block("RSA ", bytes(range(160))), base64.b64encode(digest).decode()):
        assert all(kind != "key" for kind, _ in spans(text))


def test_only_texts_that_may_hold_secrets_are_searched():
    # Made-up secrets, one of every kind, at the shortest length that counts.
    header = base64.urlsafe_b64encode(b'{"alg":""}').decode().rstrip("=")
    key = asn1(0x30, asn1(2, b"\1"), asn1(4, b"k" * 23))
    armoured = f"-----BEGIN EC PRIVATE KEY-----{base64.b64encode(asn1(0x30, asn1(2, b'\1'), asn1(4, b'k'))).decode()}-----END EC PRIVATE KEY-----"
    assigned = [f"é {name}{sign}12345678" for name in ("PassWord", "passwd", "SECRET", "Token", "api_key", "APIKEY") for sign in ("=", "' : '", '"=')]
    secrets = [*assigned, "AKIA" + "0" * 12, "0a" * 16, key.hex().upper(), base64.b64encode(key).decode(), armoured, f"{header}.a.b"]
    assert all(find_secrets(text) for text in secrets)
    assert may_hold_secrets([f"ü\n{text}\0" for text in secrets]) == [True] * len(secrets)
    assert may_hold_secrets(["The secret of a good token is its password.", "", None, "0a" * 15, "AKI A"]) == [False, False, None, False, False]
    assert may_hold_secrets([None]) == [None] and may_hold_secrets([]) == []


def test_scan_keeps_every_document(spark):
    docs = documents(spark, [(1, None, None, None), (1, "token=12345678", None, None), (2, "x " * 200_000 + "token=12345678", None, None)])
    found = sorted((r["row"]["doc_id"], [tuple(s) for s in r["secrets"]]) for r in scan_secrets(docs, ["doc_id"]).collect())
    assert found == [(1, []), (1, [("assign", 0, 14)]), (2, [("assign", 400_000, 400_014)])]


def test_languages_are_told_apart_on_unseen_documents(spark):
    draw = random.Random(4)
    words = {"xx": ["anda", "lemo", "orda", "mila"], "yy": ["krish", "wöst", "plenk", "grüt"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang, None) for i, lang in enumerate(["xx", "yy"] * 60)]
    model = train(documents(spark, rows[:80]))
    found = predict(documents(spark, rows[80:]), model, ["lang"]).collect()
    assert all(r["lang_pred"] == r["row"]["lang"] and 0.5 < r["score"] <= 1 for r in found)
    odd = documents(spark, [(1, None, "xx", None), (2, "12 -- 3", None, None), (3, "", None, None), (4, "Grüt " * 90_000, None, None)])
    assert [r["lang_pred"] for r in predict(odd, model, ["doc_id"]).orderBy("row.doc_id").collect()] == ["und", "und", "und", "yy"]
    kept = with_known_language(documents(spark, rows[:60] + [(900, "123", None, None)]))
    assert kept.count() == 60 and "lang_pred" not in kept.columns
    assert train(odd.limit(0)) is None and with_known_language(odd.limit(0)).count() == 0


def test_search_equals_sorting_all_products(spark):
    draw = np.random.default_rng(6)
    vectors = np.floor(draw.normal(size=(5000, 16)) * 3)
    vectors[100:200] = vectors[50]  # ties
    ids = draw.permutation(5000)
    q, c, score = best_scores(ids[:300], vectors[:300], ids, vectors, 7)
    products = vectors[:300] @ vectors.T
    for i in range(300):
        expected = sorted((-products[i, j], ids[j]) for j in range(5000) if ids[j] != ids[i])[:7]
        assert [(-s, ids[j]) for s, j in zip(score[q == i], c[q == i])] == expected


def test_search_leaves_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 9.0]), (2, [2.0, 1.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [inf, 1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = [tuple(r) for r in top_k(table, F.col("vec_id") % 20 == 0, 5).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert top_k(table.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_bounds_decide_which_scores_are_resolved_in_small_tables():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 6)).round(2)
    queries = vectors[:30]
    own = np.arange(30)[:, None] == np.arange(900)
    still = contenders(queries, vectors, own, np.full(30, -np.inf), 5)
    assert 30 * 5 <= still.sum() < 0.2 * still.size
    scores = np.where(own, -np.inf, queries @ vectors.T)
    for row, kept in zip(scores, still):
        assert kept[row >= np.sort(row)[-5]].all()


DATE = "2024-05-06T07:08:09Z"


def test_versions_of_a_page_have_records_of_their_own_with_all_required_fields(spark, scratch):
    rows = [(1, "u", "first"), (1, "u", "second"), (2, None, "first")]
    write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch + "/warc", DATE)
    bundle = spark.read.schema(BUNDLE_SCHEMA).parquet(scratch + "/warc").first()
    fields = [read_record(bytes(bundle["content"]), entry.asDict())[0] for entry in bundle["index"]]
    assert len({f["WARC-Record-ID"] for f in fields}) == 3
    assert all(f["WARC-Date"] == DATE and {"WARC-Type", "Content-Length"} < set(f) for f in fields)


@pytest.mark.parametrize("frame", [200, 1 << 20])
def test_archives_round_trip(spark, scratch, monkeypatch, frame):
    monkeypatch.setattr("regflow.llm.warc_bundles.FRAME_BYTES", frame)
    big, rows = "é\r\n\r\n" * 300, []
    rows += [(i, f"http://h/{i}\r\nx", big, "x") for i in (3, 9, 5)] + [(7, None, None, "x"), (8, "u", "short", "x"), (4, "u", "short", "x")]
    write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), f"{scratch}/warc", DATE)
    bundles = spark.read.schema(BUNDLE_SCHEMA).parquet(f"{scratch}/warc")
    found = {r["page_id"]: r for r in read_bundles(bundles).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        "3": ("revisit", "9"), "5": ("revisit", "9"), "9": ("response", None), **{k: ("response", None) for k in "784"}
    }
    assert bytes(found["9"]["payload"]).decode() == big and found["7"]["payload_bytes"] == 0
    assert {found[k]["payload_digest"] for k in "359"} == {hashlib.sha1(big.encode()).hexdigest()}
    for bundle in bundles.collect():
        content = bytes(bundle["content"])
        assert seek_table(content)
        for entry in bundle["index"]:
            fields, length, payload = read_record(content, entry.asDict())
            assert fields["WARC-Record-ID"] == entry["record_id"]
    write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none", DATE)
    assert read_bundles(spark.read.schema(BUNDLE_SCHEMA).parquet(f"{scratch}/none")).count() == 0
