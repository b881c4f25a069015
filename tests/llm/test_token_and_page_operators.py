"""Tokenising, language, URL and archive operators against libraries, round trips and held-out rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.bpe import VOCABULARY, default_vocabulary, encode_documents, round_trip
from tidepool.llm.language import UNKNOWN, LanguageFilter, gram_hashes, learn_languages, with_language
from tidepool.llm.token_files import token_counts
from tidepool.llm.url_filter import RULES, judge_urls
from tidepool.llm.warc import parsed, read_archive, record_bytes, write_archive
from tidepool.session import work_root


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_bpe_equals_the_library(spark, docs, texts, tokenizer):
    odd = {1000: "a<|endoftext|>  b<|endoftext|>", 1001: "don't  we'LL\r\n\r\n 12½ 三 ", 1002: " " * 500 + "ab" * 3000}
    more = spark.createDataFrame([(i, t) for i, t in odd.items()], "doc_id long, text string")
    want = {}
    for i, text in {**texts, **odd}.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[i] = (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    every = docs.select("doc_id", "text").union(more)
    assert {r[0]: tuple(r[1:]) for r in round_trip(every, default_vocabulary()).collect()} == want
    encoded = encode_documents(every, default_vocabulary()).collect()
    assert {r["doc_id"]: len(r["ids"]) for r in encoded} == {i: w[0] for i, w in want.items()}
    assert all(r["exact"] for r in encoded)


def test_languages_on_held_out_rows(spark):
    """Made-up languages with syllables of their own and some in common."""
    rng = random.Random(3)
    syllables = {"aa": "lo mi ra tu", "bb": "sch ung ei lo", "cc": "ção nh ei ra"}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(rng.randrange(3, 60))), lang)
        for i, lang in enumerate(rng.choices(list(syllables), k=600))
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = [(1000, None, None), (1001, "12 %% _", "aa"), (1002, "日", None), (1003, "LOMIRA", None)]
    learned = learn_languages(table.filter("doc_id < 400").union(spark.createDataFrame(odd[:2], table.schema)))
    assert learned.languages == ["aa", "bb", "cc"]
    got = {r[0]: r[1:] for r in with_language(table.union(spark.createDataFrame(odd, table.schema)), learned).collect()}
    right = [got[i][0] == lang for i, _, lang in rows if i >= 400]
    assert sum(right) / len(right) > 0.97
    assert got[1000] == got[1001] == (UNKNOWN, 0.0)
    assert got[1002][0] in syllables and got[1003][0] == "aa"
    assert all(0 <= score <= 1 for _, score in got.values())


def test_language_filter_finds_all_and_corrects_mistakes():
    rng = np.random.default_rng(1)
    grams = {f"l{i:02}": rng.integers(0, 1 << 63, 500).astype(np.uint64) for i in range(20)}
    languages = LanguageFilter.of(grams)
    shares = languages.shares(grams["l13"])
    assert shares[13] == 1.0 and np.delete(shares, 13).max() < 0.02
    assert not len(gram_hashes(None)) and not len(gram_hashes("12 %%"))


def test_nothing_to_learn_from(no_docs):
    assert with_language(no_docs, learn_languages(no_docs)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 8, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    lengths = {"part-0": [0, 5, 1, 0, 17, 2], "part-1": [], "part-2": [4], "part-3": [0]}
    for name, sizes in lengths.items():
        ids = [t for n in sizes for t in [7] * n + [99]]
        (tmp_path / name).write_bytes(np.array(ids[:-1] if name == "part-2" else ids, "<u2").tobytes())
    got = {}
    for row in token_counts(spark, str(tmp_path), 99, block=block).orderBy("file", "document").collect():
        got.setdefault(row["file"].rsplit("/", 1)[1], []).append((row["document"], row["n_tokens"]))
    assert got == {name: list(enumerate(sizes)) for name, sizes in lengths.items() if sizes}


URLS = [
    "http://a.example.net/en/1", "HTTP://A.Example.NET/fr/1?x=1#y", "https://example.net/en/", "https://notexample.net/en/2",
    "http://b.example.com/de/5", "http://b.example.com/dex", "http://x.org/fr/2", "http://x.org/fr", "http://net", "http://net/",
    None, "", "no scheme/net/", "http://", "x://é.net/ü?q", "http://h.net#a/b", "http://u@h.net:80/a\nb?c", "http://long.org/" + "a1" * 5000,
]


def test_url_rules(spark):
    rows = [(i, url, "taken") for i, url in enumerate(URLS * 6)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    for row in got:
        url = rows[row["page_id"]][1] or ""
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fits = [
            rule for rule in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == RULES[rule] if rule else row["verdict"] in ("allow", "block")


def test_url_model_on_held_out_rows(spark):
    """Made-up hosts: those under ``bad`` are blocked, and only the model can tell for unlisted ones."""
    rng = random.Random(5)
    rows = [(i, f"http://h{rng.randrange(99)}.{rng.choice(['good', 'bad'])}.org/{'list' if i % 2 else 'new'}/{i}") for i in range(600)]
    rules = {"good.org/list/": "allow", "bad.org/list/": "block"}
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).filter("rule IS NULL").collect()
    assert len(got) == 300
    assert sum((".bad." in r["host"]) == (r["verdict"] == "block") for r in got) > 290


def test_url_model_knows_suffixes_outside_its_sample(spark):
    """Made-up hosts, each blocked or allowed as a whole; too many for the training sample to have them all."""
    rng = random.Random(3)
    verdicts = {f"site{i}.org": rng.choice(["allow", "block"]) for i in range(100, 160)}
    rows = [f"http://{host}/{folder}/{rng.randrange(100, 1000)}" for host in verdicts for folder in ["list"] * 12 + ["new"] * 2]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    rules = {f"{host}/list/": verdict for host, verdict in verdicts.items()}
    got = judge_urls(pages, rules, max_training_urls=100).filter("rule IS NULL").collect()
    assert len(got) == 120
    assert sum(r["verdict"] == verdicts[r["host"]] for r in got) > 115


def test_urls_without_any_rule(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, None)], "page_id long, url string")
    assert {r["verdict"] for r in judge_urls(pages).collect()} == {"allow"}
    assert judge_urls(pages.filter("false")).count() == 0


def test_warc_archive_round_trip(spark):
    long, other = "<p>é</p>" * 30, "<p>other</p>\r\n\r\n" * 20
    html = {5: long, 2: long, 9: long, 1: "short", 3: "short", 4: None, 6: "", 7: other, 8: "x" * 100, 10: "x" * 100, 11: "y" * 300_000}
    pages = spark.createDataFrame([(i, f"http://a/{i}" if i % 2 else None, t, "taken") for i, t in html.items()],
                                  "page_id long, url string, html string, digest string")
    folder = work_root(spark, "test-warc")
    write_archive(pages, folder)
    records = read_archive(spark, folder)
    got = {r[0]: tuple(r[1:]) for r in parsed(records).collect()}
    first = {9: 2, 5: 2, 10: 8}
    assert got == {
        i: (len((t or "").encode()), sha(t or ""), "revisit" if i in first else "response", first.get(i)) for i, t in html.items()
    }
    stored = spark.read.parquet(f"{folder}/payloads")
    assert stored.count() == len({t or "" for t in html.values()})
    for (record,) in record_bytes(records).collect():
        header, _, rest = bytes(record).partition(b"\r\n\r\n")
        page = int(re.search(rb"urn:page:(\d+)", header).group(1))
        assert header.startswith(b"WARC/1.1\r\n") and rest == (html[page] or "").encode() + b"\r\n\r\n"

    damaged = work_root(spark, "test-warc")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{damaged}/headers")
    stored.withColumn("payload", F.lit(b"changed")).write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="damaged"):
        parsed(read_archive(spark, damaged)).collect()


def test_records_have_the_fields_that_warc_requires(spark):
    """A url with other line separators can't pass for a header line."""
    sneaky = "http://a/\u2028WARC-Refers-To: <urn:page:77>\r\u0085WARC-Type: revisit\r\u2029"
    pages = spark.createDataFrame([(1, sneaky, "é" * 90), (2, "http://b/", "é" * 90)], "page_id long, url string, html string")
    folder = work_root(spark, "test-warc")
    write_archive(pages, folder, archived_at=dt.datetime(2025, 1, 2, 3, 4, 5))
    records = read_archive(spark, folder)
    assert {r.page_id: (r.record_type, r.refers_to) for r in parsed(records).collect()} == {1: ("response", None), 2: ("revisit", 1)}
    required = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
    for header in (r.header for r in records.collect()):
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:] if line)
        assert required <= set(fields) and fields["WARC-Date"] == "2025-01-02T03:04:05Z"
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")


def test_empty_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = work_root(spark, "test-warc")
    write_archive(pages, folder)
    assert parsed(read_archive(spark, folder)).count() == 0
