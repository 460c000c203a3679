"""The corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm import exact_dedup, lm_scoring, mixing, near_dedup, neighbours, packing, sharding, surrogates, toxicity, url_filters
from shoptrail.llm.components import component_roots

WORDS = "the of and river stone light window garden paper winter summer music answer question number letter".split()
SCHEMA = "doc_id long, text string, source string, n_chars long, copies int"


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    long = made_up(1, 4000)
    texts = [None, "", " \t\n", "one", "one", "One  two", "one\ttwo", "One two", "ünïcode ß", long, long + " end", "a  b   c\n\nd", "x" * 5000, long]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 1, 7) for i, t in enumerate(texts)]
    rows += [(i, made_up(i, 30 + i), f"s{i % 3}", None, None) for i in range(100, 160)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_url_rules_match_plain_search(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "", "block")]
    urls = [None, "", "no scheme", "http://COM/", "https://a.example.com/en/1?x#y", "http://www.Example.com/en/", "http://example.com/de", "http://xexample.com/en/", "x://net", "x://a.net?b", "://", "http://com.org/en/"]
    frame = spark.createDataFrame([(u, "old") for u in urls + urls], "url string, rule string")
    for row in url_filters.judge_urls(frame, url_filters.rule_frame(spark, rules)).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_cascade_is_exact(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filters.build_cascade(keys.where("key LIKE '%7'"), keys)
    wrong = keys.where(url_filters.is_listed(levels, F.col("key")) != F.col("key").endswith("7"))
    assert wrong.count() == 0
    assert url_filters.build_cascade(keys.limit(0), keys) == []


def test_surrogates_replace_and_stay_consistent(spark):
    text = "Mrs Smith (a.b@mail.example.com, 10.1.2.3) paid with 4111 1111 1111 1111, call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text), (2, "Mrs Smith again, a.b@mail.example.com"), (3, None), (4, ""), (5, "clean words"), (5, "clean words")], "doc_id int, text string")
    got = sorted(surrogates.with_surrogates(rows, "made-up key").collect(), key=lambda r: r["doc_id"])
    first, second = got[0]["text"], got[1]["text"]
    assert [r["replaced"] for r in got] == [5, 2, 0, 0, 0, 0]
    assert not re.search(r"Smith|a\.b@|10\.1\.2\.3|4111 1111|555", first)
    assert re.search(r"Mrs \w+na ", first)[0] == re.search(r"Mrs \w+na ", second)[0]
    assert re.search(r"\S+@\S+com", first)[0].strip("(") == re.search(r"\S+@\S+com", second)[0]
    digits = [int(d) for d in re.search(r"with ([\d ]+),", first)[1] if d != " "]
    assert len(digits) == 16 and sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [r["text"] for r in got[2:]] == [None, "", "clean words", "clean words"]


def test_colliding_surrogates_are_drawn_again(spark):
    values = spark.range(150).select(F.lit("phone").alias("kind"), F.format_string("+1%03d", "id").alias("value"))
    got = surrogates.surrogate_table(values, "made-up key").collect()
    drawn = {r["surrogate"] for r in got}
    assert len(drawn) == 150 and not drawn & {r["value"] for r in got}


def test_names_never_run_out_and_surnames_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "LATIN", ("ba", "do"))
    monkeypatch.setattr(surrogates, "ENDINGS", surrogates.ENDINGS | {("f", ("ba", "do")): "na", ("m", ("ba", "do")): "ren"})
    surnames = ["S" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(60)]  # more than the 16 shortest made-up names
    values = [("name", f"Mr {first}{s}") for s in surnames for first in ("", "John ")]
    got = {r["value"]: r["surrogate"].split(" ") for r in surrogates.surrogate_table(spark.createDataFrame(values, "kind string, value string"), "made-up key").collect()}
    assert len({got[f"Mr {s}"][-1] for s in surnames}) == 60
    assert all(got[f"Mr {s}"][-1] == got[f"Mr John {s}"][-1] for s in surnames)


def test_national_phones_and_long_addresses_are_found(spark):
    private = ["(212) 555-0123", "212-555-0123", "1-212-555-0123", "020 7946 0958", "(030) 1234567", "2001:db8::8a2e:370:7334", "fe80::1", "::ffff:10.1.2.3", "2001:db8:0:0:1:0:0:1"]
    plain = ["a[1::2]", "std::abc", "12:30:45", "15 (12) 345-367", "2024-05-17", "abc::def"]
    rows = spark.createDataFrame([(f"see {v}, then",) for v in private + plain], "text string")
    found = {r[0]: [h["value"] for h in r[1]] for r in rows.select("text", surrogates.detected(F.col("text"))).collect()}
    assert found == {f"see {v}, then": [v] * (v in private) for v in private + plain}
    left = surrogates.with_surrogates(rows, "made-up key").collect()
    assert not any(v in r["text"] for v in private for r in left) and sum(r["replaced"] for r in left) == len(private)


def replaced_texts(spark, texts):
    """Each text with its surrogates and their number. All personal data below is made up."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [(r["text"], r["replaced"]) for r in surrogates.with_surrogates(rows, "made-up key").orderBy("doc_id").collect()]


def test_spellings_of_one_entity_share_a_surrogate_in_their_own_format(spark):
    phones = ["(212) 555-0123", "212-555-0123", "+1 212 555 0123", "1-212-555-0123", "+12125550123"]
    mails, cards = ["Ann.Lee@mail.org", "ann.lee@mail.org"], ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"]
    secrets = ["DEADBEEF" * 4 + "01", "deadbeef" * 4 + "01"]
    got = replaced_texts(spark, phones + mails + cards + secrets)
    assert all(n == 1 for _, n in got)
    made = [text for text, _ in got]
    shape = lambda v: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", v)))
    assert [shape(v) for v in made] == [shape(v) for v in phones + mails + cards + secrets]
    assert len({re.sub(r"\D", "", v)[-10:] for v in made[:5]}) == 1 and all(re.sub(r"\D", "", v)[0] == "1" for v in made[2:5])
    assert made[5].lower() == made[6] != mails[1]
    assert len({re.sub(r"\D", "", v) for v in made[7:10]}) == 1 and made[10].lower() == made[11] != secrets[1]


def test_long_secrets_go_and_plain_numbers_stay(spark):
    secret = "0a1b2c3d4e" * 5000
    stamp = "1700000000001"  # milliseconds; its last digit is no check digit
    (text, n), *kept = replaced_texts(spark, [f"key {secret} at {stamp}, card 126 4111111111111111", f"at {stamp}", "4111111111111112"])
    assert n == 2 and secret[:16] not in text and f" at {stamp}, card 126 4" in text and "4111111111111111" not in text
    assert kept == [(f"at {stamp}", 0), ("4111111111111112", 0)]


def test_names_keep_their_script_and_are_found_without_a_title(spark):
    texts = ["Mr Παπαδόπουλος left", "Mr Սարգսյան left", "John Carter met Alice Brown", "Mr Carter spoke", "Apache License, John said", "Mr " + "Lo" + "ng" * 30 + " left"]
    (greek, _), (armenian, _), (pair, n), (again, _), plain, (long, _) = replaced_texts(spark, texts)
    assert re.fullmatch("Mr [Α-ω]+ρεν left", greek) and re.fullmatch("Mr [Ա-և]+րեն left", armenian)
    found = re.fullmatch(r"(\w+ren) (\w+ren) met (\w+na) (\w+na)", pair)
    assert n == 2 and found and again == f"Mr {found[2]} spoke"
    assert plain == (texts[4], 0) and "ngng" not in long


def test_short_addresses_never_run_out(spark):
    mails = [f"{a}@{b}.co" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]  # every address of this shape
    got = replaced_texts(spark, [" ".join(mails)])
    made = got[0][0].split(" ")
    assert got[0][1] == len(set(made)) == len(mails) and not set(made) & set(mails)


def test_surrogates_of_empty_tables_and_other_columns(spark):
    rows = spark.createDataFrame([("a@b.org", "mine", 5)], "text string, value string, replaced int")
    assert surrogates.with_surrogates(rows.limit(0), "made-up key").collect() == []
    (row,) = surrogates.with_surrogates(rows, "made-up key").collect()
    assert row["value"] == "mine" and row["replaced"] == 1 and row["text"] != "a@b.org"


def test_toxicity_finds_held_out_and_misspelt_insults(spark, none):
    insults = ["blockhead", "nitwit", "dunderhead"]  # mild stand-ins
    rows = [(i, made_up(i, 40) + (f" {insults[i % 3]} " + made_up(i + 1, 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on(frame.where("doc_id < 400"))
    got = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(frame.where("doc_id >= 400"), model).collect()}
    assert np.mean([(s >= 0.3) == (i % 4 == 0) for i, s in got.items()]) > 0.98
    odd = model.scores([b"such a block-head and a nitwiit", b"d u n d e r h e a d blockheaad", b"", b"the river " * 5])
    assert odd[0] > 0.3 and odd[1] > 0.3 and odd[2] < 0.3 and odd[3] < 0.3
    assert toxicity.with_toxicity(none, model).count() == 0
    assert toxicity.train([b"a"], [False]).scores([b"a"])[0] < 0.01


def test_shards_are_even_and_reproducible(spark, docs, none):
    for rows in (0, 1, 2, 7, 101):
        got = sharding.deal_to_shards(spark.range(rows).toDF("doc_id"), 4, ["doc_id"]).collect()
        assert sorted((r["shard"], r["slot"]) for r in got) == sorted((i % 4, i // 4) for i in range(rows))
    one, two = (sorted(sharding.deal_to_shards(docs.repartition(n), 5, ["doc_id"], 3).select("doc_id", "shard", "slot").collect()) for n in (1, 7))
    assert one == two and len(one) == docs.count()


def test_mix_meets_targets(spark):
    rows = [(i, made_up(i, 5 + i % 40), ["a", "b", None][min(2, i % 9 // 3)]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(frame, (1, 2, 3)).collect()
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] == pytest.approx(sum(r["size"] for r in got) * weight / 6)
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=45)
    assert mixing.mix(frame.limit(0), (1, 2)).count() == 0


def test_targets_stop_at_the_cap_and_are_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 2, 1, 1), 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, "c": 670, None: 0})


def test_exact_duplicates(docs, none):
    got = exact_dedup.duplicate_groups(docs, shard_rows=8).collect()
    groups: dict = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or ""), []).append(row["doc_id"])
    want = sorted((i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == want
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_index_takes_batches_and_removals(docs):
    texts = exact_dedup.with_digest(docs).select("doc_id", "digest").cache()
    index = exact_dedup.add_texts(None, texts.where("doc_id >= 10"), 3)
    index = exact_dedup.remove_texts(exact_dedup.add_texts(index, texts.where("doc_id < 10"), 3), texts.where("doc_id = 3"), 3)
    got = {bytes(r["digest"]): (r["keep_id"], r["copies"]) for r in index.collect()}
    gone = bytes(texts.where("doc_id = 3").first()["digest"])
    want: dict = {}
    for row in texts.collect():
        keep, n = want.get(bytes(row["digest"]), (row["doc_id"], 0))
        want[bytes(row["digest"])] = (min(keep, row["doc_id"]), n + 1)
    assert got == {k: v for k, v in want.items() if k != gone}


def test_cuckoo_table_grows_from_its_stored_keys():
    table = exact_dedup.CuckooTable(2)
    keys = [random.Random(i).randbytes(32) for i in range(3000)]
    for i, key in enumerate(keys):
        table.add(key, i, 1)
    assert all(table.find(k) for k in keys) and table.buckets > 500
    table.remove(keys[0])
    assert not table.find(keys[0]) and table.find(keys[1])


def test_packed_ids_round_trip(docs, none):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got: dict = {}
    for row in packing.pack(docs.dropDuplicates()).orderBy("doc_id", "start").collect():
        assert row["length"] & (row["length"] - 1) == 0 and row["length"] <= 2048 and len(row["ids"]) == 4 * row["length"]
        got[row["doc_id"]] = got.get(row["doc_id"], b"") + bytes(row["ids"])
    for row in docs.collect():
        assert np.frombuffer(got[row["doc_id"]], "<u4").tolist() == [*plain.encode(row["text"] or "", add_special_tokens=False).ids, 1]
    assert packing.pack(none).count() == 0


def test_near_duplicate_groups_match_all_pairs(spark, docs, none):
    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = near_dedup.near_duplicate_groups(docs, 3, 2).collect()
    prints = {r["doc_id"]: plain(r["text"]) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 2) for i, p in prints.items()}
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {(i, p, group[i]) for i, p in prints.items()}
    assert len(got) == docs.count() and near_dedup.near_duplicate_groups(none, 3, 2).count() == 0


def test_sharded_links_connect_the_same_fingerprints(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 700, dtype=np.int64)
    chain = [base[0]]
    for _ in range(500):
        chain.append(chain[-1] ^ (1 << int(rng.integers(0, 62))))
    points = np.unique([*base, *(base[:300] ^ 5), *chain])
    frame = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    got = {r["node"]: r["root"] for r in component_roots(near_dedup.linked_fingerprints(frame, 2, shard_rows=64)).collect()}
    forest, bits = near_dedup.Forest(len(points)), points.view(np.uint64)
    forest.link(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2))
    assert [got.get(int(p), int(p)) for p in points] == points[forest.root].tolist()


def test_nearest_neighbours_find_nearly_all(spark):
    made = np.random.default_rng(1).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(made / np.linalg.norm(made, axis=1, keepdims=True))]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0]), (9080, [None] * 16)]
    twins = [(5000 + i, rows[0][1]) for i in range(40)]
    frame = spark.createDataFrame(rows + odd + twins, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 10, block_rows=200).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    ids, vectors = np.array([r[0] for r in rows + twins]), np.array([r[1] for r in rows + twins])
    hits = []
    for query in got:
        score = (vectors * vectors[ids == query][0]).sum(axis=1)
        best = [int(i) for i in ids[np.lexsort((ids, -score))] if i != query][:10]
        hits.append(len(set(best) & set(got[query])) / 10)
    assert len(got) == sum(i % 20 == 0 for i in ids) and np.mean(hits) >= 0.9
    assert got[5000] == [0, *range(5001, 5010)]
    assert neighbours.nearest(frame.limit(0), F.lit(True), 5).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_network_trains_on_every_window(monkeypatch):
    classes, size = lm_scoring.CLASSES, sum(math.prod(shape) for shape in lm_scoring.SHAPES.values())
    model, seen = lm_scoring.AttentionModel(np.arange(classes, dtype=np.uint8), np.zeros(classes), np.ones(classes, bool), classes, {}), []
    monkeypatch.setattr(model, "slopes", lambda x, y, live: seen.extend(y[live].tolist()) or np.zeros(size, np.float32), raising=False)
    texts = [np.full(70, i, np.uint8) for i in range(250)]
    assert lm_scoring.stepped(model, np.zeros((3, size), np.float32), texts, 2, 0) == 750
    assert Counter(seen) == {i: 140 for i in range(250)}


def test_language_model_scores(docs):
    train = docs.where("doc_id % 7 <> 2")
    got = lm_scoring.score_texts(docs, train, sample_docs=40).collect()
    words = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for r in train.collect() for w in words[r["doc_id"]])
    total = sum(counts.values())
    for row in got:
        own = words[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert -20 * len(own) * 10 < row["score"] < 0 or row["n_tokens"] < 3
    real = [r for r in got if r["doc_id"] >= 100 and r["doc_id"] % 7 == 2]
    assert sum(r["score"] for r in real) > -3 * sum(r["n_tokens"] for r in real)
    assert lm_scoring.score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_network_learns_from_every_training_text(spark, monkeypatch):
    texts = [made_up(i, 40) for i in range(1700)]
    seen = []
    counted = lm_scoring.class_pairs
    monkeypatch.setattr(lm_scoring, "class_pairs", lambda *a: seen.append(counted(*a)) or seen[-1])
    monkeypatch.setattr(lm_scoring, "GROUP_STEPS", 8)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encode = lm_scoring.encoder(lm_scoring.tokenizer_file())
    lm_scoring.score_texts(frame.limit(1), frame)
    assert seen[0].sum() == sum(map(len, lm_scoring.subwords_of([t.split() for t in texts], encode)))


def test_rare_words_have_their_share_of_the_corpus(docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "GROUP_STEPS", 8)
    whole = sorted((r["doc_id"], r["n_known"], r["score"]) for r in lm_scoring.score_texts(docs, docs).collect())
    monkeypatch.setattr(lm_scoring, "FREQUENT", 5)
    joined = sorted((r["doc_id"], r["n_known"], r["score"]) for r in lm_scoring.score_texts(docs, docs).collect())
    assert [r[:2] for r in joined] == [r[:2] for r in whole]
    assert [r[2] for r in joined] == pytest.approx([r[2] for r in whole], rel=1e-3)


def test_pipeline_stages_keep_columns_and_drop_copies(spark, docs, tmp_dir):
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(10)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, tmp_dir)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.run(spark, tmp_dir).count() > 0


def test_copies_are_dropped_by_text_and_not_by_id(spark):
    one, two, three = (made_up(i, 60) for i in (1, 2, 3))
    rows = [(1, one), (2, one), (2, two), (None, three), (None, three), (7, three), (3, two), (3, two)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(tuple(r) for r in stage(spark, frame, "").collect()) == sorted([(1, one), (2, two), (7, three)])


def test_stages_leave_other_columns_alone(spark, tmp_dir):
    # Columns named like those that the operators add.
    names = ["copies", "size", "target", "row_key", "digest", "key", "row", "keep_id", "copy", "score"]
    rows = [(k, made_up(k, 40), f"s{k % 2}", *[f"{name} of {k}" for name in names]) for k in range(30)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    spark.createDataFrame([(k, 0) for k in range(10)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    kept = frame
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, tmp_dir)
        assert kept.columns == frame.columns and {tuple(r) for r in kept.collect()} <= set(rows), name
    assert kept.count() > 0


def test_packed_documents_keep_every_token(spark):
    texts = [None, "", "an end mark <|endoftext|> inside", made_up(3, 3000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(frame).orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces if r["doc_id"] == k])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
