"""Operators on documents against plain versions, with odd and empty tables."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from tuneframe.llm import decontaminate, language_id, near_duplicates, repeated_text, secret_scan
from tuneframe.session import fresh_path

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("rule", [near_duplicates.Rule(), near_duplicates.Rule(3, 85, 2, 6)])
def test_near_duplicates(docs, prose, rule):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, rule).collect()}
    assert {k: r.component_id for k, r in got.items()} == brute.components(prose, rule.words, rule.percent)
    assert all(got[k].n_shingles == len(brute.shingles(text, rule.words)) for k, text in prose)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_pairs_around_one_template(spark):
    # Made-up texts: all share most of their words, but only two at a time are near.
    template, rows = " ".join(f"common{i}" for i in range(170)), []
    for pair in range(150):
        own = [f"own{pair}x{i}" for i in range(45)]
        rows += [(2 * pair, f"{template} {' '.join(own)}"), (2 * pair + 1, f"{template} {' '.join(own[:-12])} other{pair}")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == {doc_id: doc_id - doc_id % 2 for doc_id, _ in rows}


def test_one_document_of_each_group_stays(spark, docs, empty):
    rows = docs.union(docs)
    kept = near_duplicates.keep_one_of_each(rows)
    assert kept.columns == rows.columns
    groups = {r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_unrelated_documents_with_one_id_stay(spark, prose):
    texts = [text for _, text in prose[15:21]]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[4]), (8, texts[4]), (9, texts[5])]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(map(tuple, kept)) == Counter({row: 1 for row in rows if row != (None, texts[4])})


def test_removing_near_duplicates_shuffles_texts_once(spark, docs, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables are not broadcast
    try:
        near_duplicates.keep_one_of_each(docs.select("doc_id", "text")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    # Removing repeats carries a text as the first one of its group.
    assert sum(bool(re.search(r"\b(text|first)#", columns)) for columns in shuffled) == 1


def test_sketch_knows_its_own_codes(spark):
    codes = spark.range(0, 3000).select(F.xxhash64("id").alias("code"))
    sketch = near_duplicates._sketch(codes)
    own, other = ([r.code & (8 * len(sketch) - 1) for r in table.collect()]
                  for table in (codes, spark.range(3000, 6000).select(F.xxhash64("id").alias("code"))))
    assert all(sketch[bit >> 3] >> (bit & 7) & 1 for bit in own)
    assert sum(int(sketch[bit >> 3] >> (bit & 7) & 1) for bit in other) < 200
    assert not near_duplicates._sketch(codes.limit(0)).any()


def test_benchmark_passages(spark, docs, prose, empty):
    items = [(1, " ".join(prose[3][1].split()[5:22])), (2, "ONE"), (3, "zwei, drei!"), (4, None), (5, "..."), (6, prose[3][1]),
             (6, "one"), (None, prose[7][1]), (8, "nothing of this kind occurs in any of these texts at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = prose + [(3, "again " + prose[3][1]), (None, "x one")]
    got = decontaminate.find_contamination(spark.createDataFrame(rows, DOCS), benchmark).collect()
    want = Counter((doc_id, n, hit, tuple(named)) for (doc_id, _), (n, hit, named) in zip(rows, brute.benchmark_hits(rows, items, 10)))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert decontaminate.find_contamination(empty, benchmark).count() == 0
    clean = decontaminate.find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert clean.where("n_hit > 0").count() == 0 and clean.count() == len(prose)


def test_proximity_allows_for_a_few_other_words(spark):
    text = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    spread = text.replace("delta", "delta and then some other")
    far = "alpha beta " + "x " * 80 + "iota kappa"
    got = decontaminate.find_contamination(
        spark.createDataFrame([(1, text), (2, spread), (3, far)], DOCS), spark.createDataFrame([(9, text)], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit > 0, r.near_items) for r in got.collect()} == {1: (True, ["9"]), 2: (False, ["9"]), 3: (False, [])}


def test_repeated_text(spark, prose, empty):
    base = prose[0][1] * 3
    rows = prose + [(400, "x" * 400), (401, "x" * 120), (401, base[40:170]), (None, base), (None, base), (402, base[10:59] + "!" + base[10:60])]
    got = repeated_text.remove_repeated(spark.createDataFrame(rows, DOCS)).collect()
    want = Counter((doc_id, len((text or "").encode()), n, runs, hashlib.sha256(rest).hexdigest())
                   for (doc_id, text), (n, runs, rest) in zip(rows, brute.repeated(rows, 50)))
    assert Counter(tuple(r) for r in got) == want
    assert repeated_text.remove_repeated(empty).count() == 0


# Made-up credentials.
SECRETS = 'é PASSWORD = "abcdef" token:ab password=token:abcdefgh AKIA' + "A" * 16 + " " + "0a" * 12 + " secret"


def test_secrets_are_found_once_and_masked(spark, docs, empty):
    ledger = fresh_path(spark, "ledger")
    rows = docs.drop("score").union(spark.createDataFrame([(500, SECRETS), (501, SECRETS), (None, SECRETS)], DOCS))
    found = secret_scan.findings_digest(secret_scan.scan(rows, ledger)).where("spans <> ''").collect()
    assert len(found) == 3
    text = SECRETS
    key, hexes = text.index("AKIA"), re.search("(0a)+", text)
    assert found[0].spans == f"assign:2:20,access:{key}:{key + 20},hex:{hexes.start()}:{hexes.end()}"
    size = spark.read.parquet(ledger).count()
    assert secret_scan.scan(rows, ledger).count() == rows.count()
    assert spark.read.parquet(ledger).count() == size == rows.select("text").na.fill("").distinct().count()
    masked = secret_scan.redact_documents(rows, ledger).where("doc_id = 500").first().text
    assert masked == 'é [secret]" token:ab password=token:abcdefgh [secret] [secret] secret'
    assert secret_scan.scan(empty, fresh_path(spark, "ledger")).count() == 0


def test_language_of_held_out_texts(spark, empty):
    # Made-up languages that differ in their endings.
    endings = {"aa": ("ando", "ita"), "bb": ("ung", "keit"), "cc": ("oux", "eau")}
    rows = [(i * 3 + k, " ".join(f"{'bcdfg'[(i * j) % 5]}{ends[(i + j) % 2]}" for j in range(4 + i % 30)), lang)
            for i in range(200) for k, (lang, ends) in enumerate(endings.items())]
    table = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language_id.fit(language_id.sample_excerpts(table.where("doc_id < 450"), 100, 1000), updates=120)
    got = language_id.predict(table.where("doc_id >= 450"), model, ("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    odd = language_id.predict(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "gung " * 20_000)], DOCS), model)
    assert [r.lang_pred for r in odd.orderBy("doc_id").collect()] == ["und", "und", "und", "bb"]
    assert language_id.predict(empty, model).count() == 0
    nothing = language_id.train(table.limit(0))
    assert {r.lang_pred for r in language_id.predict(table.limit(3), nothing).collect()} == {"und"}


def test_every_language_is_learned(spark):
    rows = [(i, f"word{i} text", f"l{i % 90}") for i in range(900)] + [(900 + i, "more of one", "l0") for i in range(300)]
    table = spark.createDataFrame(rows, DOCS + ", lang string")
    assert Counter(lang for lang, _ in language_id.sample_excerpts(table, 5, 10_000)) == {f"l{k}": 5 for k in range(90)}
    assert Counter(lang for lang, _ in language_id.sample_excerpts(table, 5, 200)) == {f"l{k}": 2 for k in range(90)}


# Names that the operators use for columns of their own.
CLASHING = ("score", "lang_pred", "_lettered", "_id", "_version", "_own", "_blob", "_spans", "version", "root", "blob", "row", "rank", "a.b")


def test_all_stages_keep_the_right_rows_and_any_column(spark, prose, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up documents: originals, an exact and a near copy, one with a benchmark
    # passage, one with an invented credential, one without letters.
    texts = [text for _, text in prose[15:35]]
    changed = texts[1].split()
    changed[-1] = "changed"
    texts += [texts[0], " ".join(changed), f"{texts[2][::-1]} {prose[36][1]}", f'{texts[3][::-1]} password = "abcdef123"', "12 34", None]
    rows = [(i, text, "aa" if i % 2 else "bb", "s", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, source string, n_chars long")
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit("own "), F.col("doc_id").cast("string")))
    root = fresh_path(spark, "corpus-input")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, " ".join(prose[36][1].split()[3:20]))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    monkeypatch.setattr(pipeline, "LEAST_SCORE", 0.0)
    kept = []
    for name, stage in pipeline.STAGES[:-1]:
        path = fresh_path(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert all(docs.where(F.col(f"`{c}`") != F.concat(F.lit("own "), F.col("doc_id").cast("string"))).isEmpty() for c in CLASHING)
    assert kept == [list(range(24)), [*range(20), 22, 23], [*range(20), 23], [*range(20), 23]]
    assert docs.where("doc_id = 23").first().text.endswith('[secret]"')
    assert pipeline.STAGES[-1][1](spark, docs, root).count() == 21
