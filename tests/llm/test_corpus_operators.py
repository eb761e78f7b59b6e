"""The corpus operators against plain-Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (jaccard, jobs, licenses, mixing, piece_encoding, quality_model, quality_rules, token_counts,
                         url_rules, vector_search, warc)
from tessera.llm.tables import stored

PROSE = ("The river rose slowly over the old stone bridge while traders packed their carts, and nobody in "
         "the village could say when the rain would finally stop falling on the low green hills.")

# Made-up documents: null, blank, repeated, very long, unspaced and non-ASCII texts.
TEXTS = [None, "", " \n\t", "one", "two words", PROSE, PROSE, PROSE.replace("river", "stream"), PROSE.upper(),
         "under the MIT license. cc-by-nc, under the mit license", "Apache License, Version 2.0", "x" * 3000,
         "spam spam " * 2000, "  é漢字 😀  á\r\nb ", "<|endoftext|>a<s> b", "#$% " * 30, (PROSE + "\n") * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], i) for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, source string, size long"
    return spark.createDataFrame(rows + rows[5:6], schema), spark.createDataFrame([], schema)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(docs[0], path))
    for i, text in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.count_tokens(docs[1], path).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(docs, scratch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = piece_encoding.encode(docs[0], model)
    got, back = by_id(encoded), by_id(piece_encoding.decode(encoded, model))
    for i, text in enumerate(TEXTS):
        assert got[i]["ids"] == library.encode(text or "")
        assert back[i]["text"] == (text or "")
    assert piece_encoding.encode(docs[1], model).count() == 0
    assert [r.ids for r in piece_encoding.encode(docs[0].where("doc_id < 2"), model).collect()] == [[], []]


def test_texts_stay_where_they_are_stored_while_their_words_are_encoded(docs):
    encoded = piece_encoding.encode(docs[0], os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(part") == 1  # the words' pieces, not the texts


def test_encoded_documents_tell_whether_they_decode_to_their_text(spark, scratch):
    # Made-up texts, the last with the sign that stands for a space in pieces.
    texts = [*TEXTS, "a\u2581b"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table.write.parquet(os.path.join(scratch, "encoded", "documents.parquet"))
    got = by_id(jobs.piece_encoded(spark, os.path.join(scratch, "encoded")))
    assert [got[i]["unchanged"] for i in range(len(texts))] == [True] * len(TEXTS) + [False]


def test_quality_rules_keep_prose_and_drop_junk(docs):
    got = by_id(quality_rules.judge_texts(docs[0]))
    assert [i for i in got if got[i]["kept"]] and all(got[i]["kept"] for i in (5, 7))
    assert not any(got[i]["kept"] for i in (0, 1, 2, 3, 11, 12, 15, 16))
    assert got[16]["n_dup_lines"] == 39 and got[15]["n_symbols"] == 90
    kept = quality_rules.keep_well_formed(docs[0])
    assert kept.columns == docs[0].columns and {5, 7} <= {r.doc_id for r in kept.collect()}
    assert quality_rules.judge_texts(docs[1]).count() == 0


# Made-up stories in scripts whose letters take two or three bytes, and one in English.
STORIES = [
    "清晨的雾还没有散， 河边的老桥上已经站满了卖菜的人。\n"
    "王婶把新摘的黄瓜摆在竹篮里， 一边吆喝， 一边跟隔壁摊子的年轻人聊起昨夜的暴雨。\n"
    "她说屋顶漏了三处， 孩子们用脸盆接水， 整晚都没睡好。\n"
    "太阳慢慢升起来， 照在湿漉漉的石板路上， 远处传来火车的汽笛声。\n"
    "镇上的小学今天开学， 几个背着书包的孩子踩着水洼跑过去， 笑声惊飞了屋檐下的麻雀。\n"
    "中午时分， 茶馆里坐满了客人， 说书先生敲响醒木， 讲起一百年前修桥的故事：那时候木匠李师傅带着徒弟， 从山里运来最结实的松木， 花了整整两个冬天才把桥修好。\n"
    "听众们喝着热茶， 嗑着瓜子， 谁也不愿意提前离开。\n"
    "傍晚又下起了小雨， 灯笼一盏一盏亮起来， 映在河面上轻轻摇晃。",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и "
    "должны поступать в отношении друг друга в духе братства. Утренний туман ещё не рассеялся, а на старом "
    "мосту уже толпились торговцы овощами. Бабушка раскладывала свежие огурцы в корзине и рассказывала соседу "
    "о вчерашнем ливне: крыша протекла в трёх местах, дети подставляли тазы и почти не спали. Солнце медленно "
    "поднималось над мокрой мостовой, вдалеке послышался гудок поезда. Сегодня начинались занятия в школе, и "
    "дети с ранцами бежали, перепрыгивая через лужи.",
    "The morning fog had not lifted yet, but the old bridge by the river was already crowded with people "
    "selling vegetables. Grandmother laid fresh cucumbers in her basket and told the young man at the next "
    "stall about last night's storm: the roof leaked in three places, the children caught water in basins, and "
    "hardly anyone slept. Slowly the sun climbed above the wet paving stones, and far away a train blew its "
    "whistle. School began today, so pupils with heavy satchels ran past, jumping over puddles and frightening "
    "sparrows from the eaves. At noon the tea house filled up; a storyteller struck the table and spoke of "
    "how, a hundred years ago, a carpenter named Lee hauled the toughest pine from the mountains and needed "
    "two whole winters to finish the bridge.",
]


def test_base64_text_is_rejected_and_prose_of_any_script_kept():
    data = np.random.default_rng(1).bytes(40_000)
    dumps = [base64.encodebytes(data[:n]).decode() for n in (600, 1000, 3000, 9000, 40_000)]
    assert not any(quality_rules.measure(pa.array(dumps))["kept"].to_pylist())
    prose = [story[:n] for story in STORIES for n in (150, 300, 600)]
    assert all(quality_rules.measure(pa.array(prose))["kept"].to_pylist())


def test_the_end_of_a_text_counts_by_its_bytes(spark, data_dir):
    # A long good document with made-up dull words as its second chunk; the last chunk is a short one.
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    prose = (docs.join(labels.where("quality = 1"), "doc_id").where("length(text) = octet_length(text)")
             .orderBy(F.desc(F.length("text"))).first().text)
    random = np.random.default_rng(2)
    dull = " ".join("".join(random.choice(["ban", "no", "ti"], 7)) for _ in range(300))[:4096]
    text = prose[:4096] + dull + prose[4096:len(prose) // 4096 * 4096 - 1000]
    got = {name: column[0].as_py() for name, column in quality_rules.measure(pa.array([text])).items()}
    assert got["odd_chunks"] == pytest.approx(4096 / len(text)) and got["kept"]


def test_licences_are_found_whole_and_changed(spark, docs):
    got = by_id(licenses.license_spans(docs[0]))
    assert sorted((s["label"], s["start"]) for s in got[9]["spans"]) == [("cc-by-nc", 4), ("mit", 0), ("mit", 7)]
    assert [s["label"] for s in got[10]["spans"]] == ["apache-2"]
    assert got[0]["n_words"] == 0 and got[0]["spans"] == [] and len(got) == len(TEXTS)
    notice = licenses.NOTICES[1].text.replace("binary", "object or binary")
    found = licenses.license_spans(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert [s["label"] for s in found["spans"]] == ["bsd"]


def test_licence_spans_have_the_notice_in_order(spark):
    # Made-up texts: repeated and reversed parts of a notice, then whole and changed copies.
    notice = licenses.NOTICES[0].text
    runs = [" ".join(notice.split()[i:i + 3]) for i in range(0, 18, 3)]
    texts = ["free of charge " * 11, " ".join(reversed(notice.split())), " ".join(f"{r} {r} {r}" for r in reversed(runs)),
             "free of charge " * 11 + notice, f"see: {notice} and {notice.replace('any person', 'any other person')}"]
    found = by_id(licenses.license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    got = {i: sorted((s["start"], round(18 * s["share"])) for s in r["spans"]) for i, r in found.items()}
    assert got == {0: [], 1: [], 2: [], 3: [(33, 18)], 4: [(1, 18), (22, 16)]}


def brute_groups(texts, k, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_groups_equal_brute_force(spark, docs):
    random = np.random.default_rng(7)
    base = [f"w{i}" for i in random.integers(0, 400, 120)]
    texts = list(TEXTS)
    for copies in range(150):  # more near copies than are paired one by one
        words = list(base)
        for at in random.integers(0, 120, random.integers(0, 4)):
            words[at] = f"n{random.integers(0, 50)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for k, percent in ((3, 90), (5, 80)):
        got = by_id(jaccard.similar_groups(table, k, percent))
        assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == brute_groups(texts, k, percent)
    assert jaccard.similar_groups(docs[1]).count() == 0


def test_dropping_similar_texts_survives_other_file_splits(spark, scratch, monkeypatch):
    # Made-up texts: every one is there twice and shares no words with the others.
    rows = [(i, " ".join(f"w{i // 2}x{j}" for j in range(20))) for i in range(40)]
    path = os.path.join(scratch, "split-docs")
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").write.parquet(path)
    size, find = "spark.sql.files.maxPartitionBytes", jaccard.similar_groups
    before = spark.conf.get(size)

    def find_then_split(*args):
        groups = stored(find(*args), "found-groups")
        spark.conf.set(size, "4k")
        return groups

    monkeypatch.setattr(jaccard, "similar_groups", find_then_split)
    spark.conf.set(size, "1g")
    try:
        kept = [r.doc_id // 2 for r in jaccard.drop_similar(spark.read.parquet(path)).collect()]
    finally:
        spark.conf.set(size, before)
    assert sorted(kept) == list(range(20))


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 3}" if i % 4 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(table).collect()
    taken = {}
    for r in got:
        assert r["copies"] <= 2
        key = (r["source_size"], r["target"])
        taken[key] = taken.get(key, 0) + r["copies"] * r["size"]
    assert all(abs(words - target) <= 40 for (_, target), words in taken.items())
    assert abs(sum(t for _, t in taken) - 1.5 * sum(s for s, _ in taken)) < 1e-6 * sum(s for s, _ in taken)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(table).collect()))
    mixed = mixing.sample_mix(docs[0])
    assert mixed.columns == docs[0].columns and mixed.count() == sum(r["copies"] for r in mixing.mix_sources(docs[0]).collect())
    assert mixing.mix_sources(docs[1]).count() == 0


def test_mixes_prefer_long_documents(spark, scratch):
    # Made-up texts of one source, half of them a hundred times as long as the others.
    table = spark.createDataFrame([(i, "word " * (1 + i % 2 * 99), "s") for i in range(2000)],
                                  "doc_id long, text string, source string")
    table.write.parquet(os.path.join(scratch, "mixed", "documents.parquet"))
    twice = [r for r in jobs.source_mix(spark, os.path.join(scratch, "mixed")).collect() if r["taken"] == 2 * r["size"]]
    assert sum(r["size"] == 100 for r in twice) > 2 * sum(r["size"] == 1 for r in twice) > 0
    preference = mixing.longer_first(F.col("text"))
    taken = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(table, preference=preference).collect()}
    assert Counter(r["doc_id"] for r in mixing.sample_mix(table, preference=preference).collect()) == taken


def test_longest_url_rule_wins(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("org", "/fr/", "allow")]
    urls = [None, "", "a.net/en/", "http://A.net/en/1?q", "https://b.a.net/en/xy#t", "ftp://net/", "http://xnet/",
            "http://z.org/fr/", "http://z.org/fr", "http://a.net", "http://z.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: r.rule for r in got} == {
        0: None, 1: None, 2: None, 3: "a.net/en/", 4: "a.net/en/x", 5: "net/", 6: None, 7: "org/fr/", 8: None, 9: None,
        10: "org/fr/"}


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in np.round(random.normal(size=20), 1)]) for i in range(200)]
    odd = [(200, None), (201, [None, 1.0]), (202, [float("nan")] * 20), (203, vectors[0][1]), (204, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v + [0.0] * (20 - len(v)))).astype(int)
             for i, v in vectors + odd if v and None not in v and np.isfinite(v).all()}
    want = {(q, rank + 1, i, -s) for q in whole if q % 20 == 0 for rank, (s, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5])}
    assert set(map(tuple, vector_search.nearest(table, F.col("id") % 20 == 0, k=5).collect())) == want
    assert vector_search.nearest(table, F.col("id") < 0).count() == 0
    assert vector_search.nearest(table.where("vec_id = 0"), F.col("id") == 0).count() == 0


def test_archive_audit_finds_each_damaged_record(spark):
    record = lambda text: f"WARC/1.0\r\nWARC-Target-URI: u\r\nContent-Length: {len(text)}\r\n\r\n{text}".encode()
    rows = [("a", 1000 * i, "u", record("x" * (i % 7))) for i in range(300)] + [("b", 0, "u", b"")]
    schema = "archive string, offset long, uri string, content binary"
    other = [("a", 5000, "u", b"damaged"), *rows[:5], *rows[6:200], *rows[201:], ("c", 0, "u", b"new")]
    tables = [spark.createDataFrame(r, schema) for r in (rows, other)]
    found = {(r.archive, r.offset, r.finding) for r in warc.audit(*tables).collect()}
    assert found == {("a", 5000, "changed"), ("a", 200_000, "missing"), ("c", 0, "added")}
    assert warc.audit(tables[0], tables[0]).count() == 0
    assert warc.audit(tables[0].limit(0), tables[0].limit(0)).count() == 0


def _archive(spark, folder, pages):
    rows = spark.createDataFrame([(0, i, f"http://a/{i}", text) for i, text in pages], "archive int, place int, uri string, text string")
    record = warc.resource_record(F.col("place"), F.col("uri"), F.lit("2026-01-01").cast("timestamp"), F.col("text"))
    warc.write_archives(rows.coalesce(1).select("archive", "place", record.alias("record")), folder)
    return warc.read_archives(spark, folder)


def test_archives_come_back_record_by_record(spark, tmp_path):
    quoted = "a page that quotes a record\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc"
    texts = ["", None, "é\r\n\r\nx", quoted, "y" * 5_000_000, *("line\r\n" * (i % 50) for i in range(2000))]
    rows = _archive(spark, str(tmp_path / "archives"), list(enumerate(texts))).orderBy("offset").collect()
    assert [bytes(r.content).split(b"\r\n\r\n", 1)[1].decode() for r in rows] == [t or "" for t in texts]
    assert [r.uri for r in rows] == [f"http://a/{i}" for i in range(len(texts))]
    ends = [r.offset + len(r.content) + 4 for r in rows]
    assert [r.offset for r in rows] == [0, *ends[:-1]]


def test_wrongly_stated_lengths_end_at_the_next_record():
    record = lambda size, text: f"WARC/1.0\r\nContent-Length: {size}\r\n\r\n{text}".encode()
    pieces = [record(9000, "one"), record(3, "two"), record(1, "three"), b"no header", record(4, "four")]
    assert [r for _, r in warc.whole_records(iter(pieces))] == pieces


def test_audit_tells_damage_from_moved_records(spark, tmp_path):
    pages = [(i, f"page {i} " * (i % 40)) for i in range(1000)]
    damaged = [(i, text.upper() if i == 700 else text) for i, text in pages if i != 100]
    sides = [_archive(spark, str(tmp_path / name), rows) for name, rows in (("a", pages), ("b", damaged))]
    found = {(r.uri, r.finding, r.records) for r in warc.audit(*sides).collect()}
    assert found == {("http://a/100", "missing", 1), ("http://a/700", "changed", 1), ("http://a/101", "moved", 898)}


def test_classifier_agrees_with_held_out_labels(spark, data_dir, docs):
    table = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = quality_model.score_texts(table, quality_model.train(table))
    labelled = scored.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in labelled]) > 0.93
    assert quality_model.score_texts(docs[1], quality_model.train(docs[1])).count() == 0


def test_text_made_of_few_syllables_is_rejected():
    # Made-up texts: the words of a story, and many different words put together from three syllables.
    random = np.random.default_rng(6)
    dull = " ".join("".join(random.choice(["ban", "no", "ti"], 7)) for _ in range(300))
    assert quality_rules.measure(pa.array([dull, STORIES[2]]))["kept"].to_pylist() == [False, True]
    assert not quality_rules.measure(pa.array([dull]))["base_failed"][0].as_py()


def test_a_sample_is_taken_from_corpora_of_any_size():
    for documents in (1, 8000, 10**6, 50 * 10**9, 10**13):
        share = quality_model.sample_limit(documents, 8000) / 2**62
        assert share * documents == pytest.approx(min(documents, 8000))


def test_good_rows_are_kept_with_all_columns(spark):
    # Made-up junk and prose; an extra column has a name that the classifier uses itself.
    random = np.random.default_rng(8)
    words = [w.strip(".,") for w in PROSE.split()]
    prose = [" ".join(random.choice(words, 60)).capitalize() + "." for _ in range(150)]
    junk = ["$$$ BUY ### NOW %%% " * int(random.integers(10, 40)) for _ in range(100)] + [None, ""]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(prose + junk)], "doc_id long, text string, score double")
    kept = quality_model.keep_good(table, quality_model.train(table))
    found = [r.doc_id for r in kept.collect()]
    assert kept.columns == table.columns and len(found) > 140 and max(found) < len(prose)
