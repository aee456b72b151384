"""Corpus operators on small texts, against brute-force versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slopekit.llm.components import connected_components
from slopekit.llm.decontaminate import find_benchmark_items
from slopekit.llm.fingerprints import THRESHOLD, containment, likeness, merged, with_fingerprint, with_next
from slopekit.llm.identifiers import find_identifiers, form_spans, mask_identifiers
from slopekit.llm.jaccard import _blocks, _profile, near_duplicates
from slopekit.llm.language import fit_languages, identify_languages
from slopekit.llm.mixing import SCHEDULES, mix_sources
from slopekit.llm.quotations import link_quotations
from slopekit.llm.substring import level_lengths, remove_repeated_passages
from slopekit.llm.tokens import TokenCounter, count_tokens

SCHEMA = "doc_id bigint, text string, lang string, source string"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta Epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(9)) for _ in range(n))


def _rows() -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    base, passage = _text(rng, 120), _text(rng, 30)
    rows = [(i, _text(rng, rng.randrange(5, 80)), "en", "a") for i in range(30)]
    rows += [(40 + i, base, None, "b") for i in range(6)]
    for i in range(8):
        words = base.split()
        words[10 * i] = f"changed{i}"
        rows.append((60 + i, "  ".join(words), "en", None))
    rows += [(80 + i, f"{_text(rng, 20)}\n{passage}\t{_text(rng, 20)}", "en", "a") for i in range(5)]
    rows += [(90, None, None, None), (91, "", "en", "a"), (92, " \n ", "en", "a"), (93, "one", "en", "c"), (94, "ONE", "en", "c")]
    rows += [(95, _text(rng, 3000), "en", "c"), (95, passage, "en", "c"), (41, base, None, "b")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # Further columns may have the names that operators use themselves.
    return spark.createDataFrame(_rows(), SCHEMA).selectExpr("*", "1 as id", "'x' as shard", "2 as component").repartition(5)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_passages(spark, docs):
    first: dict[tuple, int] = {}
    for key, text, *_ in _rows():
        words = _words(text)
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, key), key)
    want = []
    for key, text, *_ in _rows():
        words = _words(text)
        gone = {i + k for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < key for k in range(13)}
        want.append((key, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert sorted(map(tuple, remove_repeated_passages(docs, "text", "doc_id").collect())) == sorted(want)
    assert level_lengths(13) == [7, 13] and level_lengths(50) == [7, 13, 25, 50]
    assert remove_repeated_passages(docs.limit(0), "text", "doc_id").count() == 0


def test_longer_passages_pass_several_levels(spark, docs):
    kept = remove_repeated_passages(docs, "text", "doc_id", length=28)
    removed = {r["doc_id"]: r["n_removed"] for r in kept.where("doc_id between 80 and 84").collect()}
    assert removed == {80: 0, 81: 30, 82: 30, 83: 30, 84: 30}


def _shingles(text: str | None) -> set:
    words = [w.lower() for w in _words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _linked(rows: list[tuple]) -> list[tuple]:
    """Each row's key, number of shingles and component, from all pairs."""
    sets = [_shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = defaultdict(lambda: 1 << 60)
    for i, row in enumerate(rows):
        least[find(i)] = min(least[find(i)], row[0])
    return sorted((row[0], len(sets[i]), least[find(i)]) for i, row in enumerate(rows))


def test_near_duplicates(spark, docs):
    assert sorted(map(tuple, near_duplicates(docs, "text", "doc_id").collect())) == _linked(_rows())
    assert near_duplicates(docs.limit(0), "text", "doc_id").count() == 0


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    """Groups of edited copies far above what a task may take, some linked only through others."""
    monkeypatch.setattr("slopekit.llm.jaccard.CELL_DOCS", 10)
    monkeypatch.setattr("slopekit.llm.jaccard.BLOCK_SHINGLES", 1500)
    rng = random.Random(5)
    rows = []
    for base in (_text(rng, 100).split() for _ in range(2)):
        for _ in range(120):
            words = list(base)
            for _ in range(rng.choice((1, 1, 2, 3, 4))):
                words[rng.randrange(100)] = f"edit{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
        chain = list(base)
        for i in range(0, 60, 3):
            chain[i : i + 3] = ["x", "y", f"z{i}"]
            rows.append((2000 + len(rows), " ".join(chain)))
    rows += [(3000 + i, _text(rng, 60)) for i in range(20)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), "text", "doc_id")
    assert sorted(map(tuple, got.collect())) == _linked(rows)


def test_blocks_are_bounded_and_let_others_meet_everyone(spark, monkeypatch):
    monkeypatch.setattr("slopekit.llm.jaccard.BLOCK_SHINGLES", 1000)
    rest = spark.createDataFrame([(c, i, i % 5 > 0) for c, size in ((1, 300), (2, 8)) for i in range(size)], "cell bigint, id bigint, similar boolean")
    sizes = spark.createDataFrame([(i, 50) for i in range(300)], "id bigint, n bigint")
    parts = defaultdict(set)
    for part, key in _blocks(rest, sizes).collect():
        parts[part].add(key)
    assert max(map(len, parts.values())) <= 3 * 1000 / 50
    met = {(a, b) for part in parts.values() for a in part for b in part}
    assert all((a, b) in met for a in range(0, 300, 5) for b in range(300))


def test_components_of_a_path(spark):
    order = random.Random(3).sample(range(40), 40)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (90, 91), (5, 5), (None, 1)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == dict.fromkeys(range(40), 0) | {90: 90, 91: 90}


def _cased_shingles(text: str | None) -> set[tuple]:
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_fingerprints_estimate_similarity(spark, docs):
    marked = with_fingerprint(docs, "text", "sketch")
    pairs = marked.select(F.col("text").alias("a"), F.col("sketch").alias("s")).crossJoin(
        marked.select(F.col("text").alias("b"), F.col("sketch").alias("t")))
    errors = []
    for a, b, near in pairs.select("a", "b", likeness(F.col("s"), F.col("t"))).collect():
        one, two = _cased_shingles(a), _cased_shingles(b)
        exact = len(one & two) / len(one | two) if one | two else 1.0
        assert exact < 1 or near == 1
        if len(one | two) >= 60:
            errors.append(abs(near - exact))
    assert max(errors) < 0.35 and sum(errors) / len(errors) < 0.02


def test_fingerprints_of_unequal_texts(spark):
    rng = random.Random(11)
    long, short = _text(rng, 6000), [_text(rng, n) for n in (5, 6, 9, 14, 60, 400)] * 5
    inside = " ".join(long.split()[1000:1400])
    rows = [(t, long, 0.0) for t in short] + [(inside, long, 1.0), ("", long, 1.0), (None, long, 1.0)]
    pairs = spark.createDataFrame(rows, "a string, b string, exact double")
    pairs = with_fingerprint(with_fingerprint(pairs, "a", "s"), "b", "t")
    pairs = with_fingerprint(pairs.withColumn("ab", F.concat_ws("\n", F.lit("x y z w v"), "a")), "ab", "u")
    s, t = F.col("s"), F.col("t")
    got = pairs.select("a", "exact", containment(s, t).alias("share"), F.size("s").alias("n"), (merged(s, t) == merged(t, s)).alias("same"),
                       F.size(F.array_except("s", merged(s, F.col("u")))).alias("lost"), (F.get("s", F.lit(0)) < THRESHOLD).alias("known"))
    for r in got.collect():
        assert r["share"] == (r["exact"] if r["n"] == 0 or r["known"] else None), r
        assert r["same"] and (r["lost"] == 0 or not r["known"])


def test_next_row_wraps_around(spark, docs, monkeypatch):
    monkeypatch.setattr("slopekit.llm.fingerprints.RANGE_BYTES", 500)
    unique = docs.dropDuplicates(["doc_id"]).select("doc_id", "text")
    ids = sorted({r[0] for r in _rows()})
    got = {r["doc_id"]: r["next_doc_id"] for r in with_next(unique, "doc_id", "text", ["doc_id"]).collect()}
    assert got == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_spliced_token_counts_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    counter, rng = TokenCounter(model, chunk=40, overlap=4), random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice("ab  \n\t é😀漢<s>▁the of and  ") for _ in range(rng.randrange(1, 300)))
        assert counter.count(text) == TokenCounter.count(counter, text) == len(counter.processor.encode(text)), text
    got = sorted((r["doc_id"], r["n_tokens"]) for r in count_tokens(docs, "text", "doc_id", path).collect())
    assert got == sorted((r[0], len(counter.processor.encode(r[1] or ""))) for r in _rows())


def test_languages_learn_from_labels(spark):
    rng = random.Random(2)
    words = {"en": "the and of that with this from have".split(), "de": "und der die nicht mit sich auch eine".split()}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(12)), k) for i in range(60) for k in words]
    labelled = spark.createDataFrame(rows, "id int, text string, lang string")
    model = fit_languages(labelled, "text", "lang", "id")
    asked = spark.createDataFrame([(1, "that from the with"), (2, "nicht und eine"), (3, None), (4, "12 !"), (5, "und " * 300_000)], "id int, text string")
    found = {r["id"]: (r["lang_pred"], r["score"]) for r in identify_languages(asked, "text", model, ["id"]).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "de"]
    assert found[3][1] == 0 and all(0 <= s <= 1 for _, s in found.values())
    empty = fit_languages(labelled.where("lang is null"), "text", "lang", "id")
    assert {r["lang_pred"] for r in identify_languages(asked, "text", empty, ["id"]).collect()} == {"und"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randrange(0, 50)) for i in range(4000)]
    plan = mix_sources(spark.createDataFrame(rows, "id bigint, source string, size int"), "id", "source", "size").toPandas()
    assert len(plan) == len(rows) and (plan.taken <= 2 * plan["size"]).all()
    sums = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums.taken - sums.target) <= 100).all()
    assert abs(sums.target.sum() - 1.5 * plan["size"].sum()) < 1
    times = plan.positions.explode().dropna().astype(float)
    assert times.between(0, 1).all()


def test_schedules_decide_what_the_run_holds_at_each_moment(spark):
    rng = random.Random(9)
    rows = [(i, "abcd"[i % 4], rng.randrange(1, 40)) for i in range(8000)]
    rows += [(9000, "none", 0), (9001, None, None)]
    plan = mix_sources(spark.createDataFrame(rows, "id bigint, source string, size int"), "id", "source", "size").toPandas()
    assert (plan.taken == plan["size"] * plan.positions.map(len)).all()
    source = {i: s for i, s, _ in rows}
    run = plan.explode("positions").dropna(subset=["positions"]).sort_values("positions")
    done = run["size"].cumsum() / run["size"].sum()
    assert abs(done - run.positions.astype(float)).max() < 0.01  # a position is the share of the run that lies before it

    time = np.linspace(0, 1, 10_001)
    targets = plan.assign(source=plan.id.map(source)).groupby("source")["target"].first()
    due = {}
    for name, schedule in zip("abcd", [*SCHEDULES, SCHEDULES[0]], strict=True):
        rate = np.interp(time, *zip(*schedule, strict=True))
        due[name] = np.cumsum(rate) / rate.sum() * targets[name]
    whole = sum(due.values())
    for half in (0.25, 0.5, 0.75):
        at = np.searchsorted(whole, half * whole[-1])
        held = run[run.positions < half].assign(source=lambda r: r.id.map(source)).groupby("source")["size"].sum()
        assert all(abs(held[s] - due[s][at]) < 0.01 * whole[-1] for s in due)


def test_profiles_are_passed_on_in_small_batches():
    ids = list(range(5000))
    batch = pa.RecordBatch.from_pydict({"id": ids, "text": [f"a b c d e {i}" for i in ids]})
    found = list(_profile(np.empty(0, np.uint64), True)(iter([batch])))
    assert max(b.num_rows for b in found) <= 1000
    assert [i for b in found for i in b["id"].to_pylist()] == ids


_FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def test_identifiers_by_form():
    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choice("a@.1 2-+()9é0_") for _ in range(rng.randrange(50)))
        spans = [m.span() for m in re.finditer(_FORMS[0], text)]
        assert [s[1:] for s in form_spans(text) if s[0] == 0] == spans
        spans = [m.span() for m in re.finditer(_FORMS[1], text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[1:] for s in form_spans(text) if s[0] == 1] == spans


def test_trusted_words_mark_other_identifiers(spark):
    # Made-up numbers; the last one has no form of its own.
    rows = [(i, f"please call me {'+1 555 0100 %03d' % i} today") for i in range(200)] + [(900, "please call me 5550100999 today"), (901, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in find_identifiers(df, "text", "doc_id").collect()}
    assert [tuple(s) for s in found[900]["by_context"]] == [(3, 15, 25)] and not found[900]["by_form"]
    masked = {r["doc_id"]: r["text"] for r in mask_identifiers(df, "text", "doc_id").collect()}
    assert masked[900] == masked[7] == "please call me <phone> today" and masked[901] is None


def test_found_identifiers_make_more_words_trusted(spark):
    # Made-up numbers: no value after "ring" has a form of its own, but some are also announced by "call".
    rows = [f"please call me {'+1 555 0100 %03d' % i} today" for i in range(200)]
    rows += [f"please call me 5550100{i} today" for i in range(200, 220)] + [f"or ring 5550100{i} later" for i in range(200, 221)]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_identifiers(df, "text", "doc_id").collect()}
    assert masked[len(rows) - 1] == "or ring <phone> later"


def test_trusted_words_mark_written_out_forms(spark):
    # Made-up numbers and addresses.
    rows = [f"please call me {'+1 555 0100 %03d' % i} today" for i in range(100)] + [f"you can mail user{i}@example.com today" for i in range(100)]
    asked = {
        "please call me 555 010 0999 today": "please call me <phone> today",
        "please call me (555) 010-0999, today": "please call me <phone>, today",
        "please call me 5550100999 5550100998 today": "please call me <phone> <phone> today",
        "please call me 5550100999 today": "please call me <phone> today",
        "please call me jane at example.com": "please call me jane at example.com",
        "you can mail jane(at)example.com today": "you can mail <email> today",
        "you can mail jane.doe [at] example [dot] com today": "you can mail <email> today",
        "you can mail jane at example dot com": "you can mail <email>",
    }
    df = spark.createDataFrame(list(enumerate([*rows, *asked])), "doc_id bigint, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_identifiers(df, "text", "doc_id").collect()}
    assert [masked[len(rows) + i] for i in range(len(asked))] == list(asked.values())


def test_benchmark_items_are_found(spark, docs):
    rng = random.Random(9)
    item = _text(rng, 40)
    edited = item.split()
    edited[20] = "other"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id bigint, text string")
    rows = [(500, f"before {item.upper()}, after"), (501, f"{_text(rng, 50)} {' '.join(edited)}"), (502, " ".join(item.split()[:20]))]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = find_benchmark_items(texts, "text", "doc_id", items, "text", "item_id").collect()
    assert sorted((r["doc_id"], r["item_id"], r["word"]) for r in found) == [(500, 1, 1), (501, 1, 50)]


def test_quotes_link_replies(spark):
    # Made-up messages.
    rows = [("m", 1, "Hello there."), ("m", 2, "Fine!\n> hello   there"), ("m", 3, "Good.\n> Fine!\n> > Hello there."), ("m", 4, None), ("n", 9, "> Fine!\nNo.")]
    df = spark.createDataFrame(rows, "box string, sent int, text string")
    found = {r["sent"]: (r["said"], r["answers"], r["opened_by"], r["depth"]) for r in link_quotations(df, "text", "box", "sent", []).collect()}
    assert found == {1: ("Hello there.", None, 1, 0), 2: ("Fine!", 1, 1, 1), 3: ("Good.", 2, 1, 2), 4: ("", None, 4, 0), 9: ("No.", None, 9, 0)}


def test_partial_and_mixed_quotes_link_replies(spark):
    # Made-up messages.
    rows = [
        (1, "The train is late. It leaves\nat nine.\n\nBring the maps.\nAnd tea."),
        (2, "Who has the keys?\n\nBring the maps."),
        (3, "Sure.\n> It leaves at nine."),
        (4, "Me.\n> Who has the keys?\n> And tea.\nYes.\n> The train is late."),
        (5, "Fine.\n> Bring the maps.\n> And tea."),
        (6, "All right.\n> Nobody said this."),
    ]
    df = spark.createDataFrame([("m", *r) for r in rows], "box string, sent int, text string")
    found = {r["sent"]: r["answers"] for r in link_quotations(df, "text", "box", "sent", []).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: None}


def test_common_phrases_link_to_the_latest_message(spark):
    # Made-up messages: few phrases, said and quoted by many.
    rng = random.Random(8)
    phrases = ["thanks", "fine", "see you", None]
    rows = []
    for i in range(300):
        own, first, second = rng.choice(phrases[:3]), rng.choice(phrases), rng.choice(phrases)
        quoted = [f"> {first}"] * bool(first) + [f"> > {second}"] * bool(first and second)
        rows.append((rng.choice(["m", "m", "m", "n", None]), rng.randrange(200), i, "\n".join([own, *quoted]), own, first, first and second))
    df = spark.createDataFrame([r[:4] for r in rows], "box string, sent int, number int, text string")
    found = {r["number"]: r["answers"] for r in link_quotations(df, "text", "box", "sent", ["number"]).collect()}
    for box, sent, number, _, _, first, second in rows:
        earlier = [(r[5] == second, r[1]) for r in rows if first and box and r[0] == box and r[4] == first and r[1] < sent]
        assert found[number] == (max(earlier)[1] if earlier else None)
