"""The corpus pipeline on a small folder: what each stage removes is planted, and no more than that goes."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actionlog.llm.queries import read

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """(documents planted, what each stage returns).

    The learned languages are invented from syllables; other scripts, random
    letters, copies and benchmark passages are made up for the test.
    """
    rng = random.Random(8)
    syllables = {"xx": ["ba", "do", "ki", "lu"], "yy": ["sche", "tör", "gn", "waf"]}

    def words(lang, n):
        return ["".join(rng.choices(syllables[lang], k=rng.randint(2, 5))) for _ in range(n)]

    texts = {f"{lang}{i}": " ".join(words(lang, 300)) for lang in syllables for i in range(20)}
    texts |= {"letters": " ".join("".join(rng.choices("cefhjmpqvz", k=6)) for _ in range(200)), "russian": "Это обычный русский текст о погоде. " * 9}
    texts |= {"numbers": "12 345 " * 50, "empty": "", "null": None}
    texts["copy"] = texts["xx1"] + " end"
    shared = words("yy", 60)
    texts["passage1"] = " ".join(words("yy", 200) + shared)
    texts["passage2"] = " ".join(words("yy", 150) + shared + words("yy", 150))
    item = words("xx", 40)
    texts["leak"] = " ".join(words("xx", 100) + item)
    names = list(texts)
    rows = [(i, texts[name], name[:2] if name[:2] in syllables else None, f"s{i % 3}", None) for i, name in enumerate(names)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", " ".join(item)), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, results = read(spark, folder, "documents"), {}
    for stage, function in corpus_pipeline.STAGES:
        path = f"{folder}/{stage}"
        function(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        results[stage] = {names[r["doc_id"]]: r["text"] for r in docs.collect()}
        if stage != "mixing":
            assert docs.columns == SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
    mixed = corpus_pipeline.run(spark, folder)
    return texts, results, mixed


def test_each_stage_removes_what_it_should(run):
    texts, results, _ = run
    known = set(texts) - {"letters", "russian", "numbers", "empty", "null"}
    assert set(results["language"]) == known
    assert set(results["near_duplicates"]) == known - {"copy"}
    cut = {name for name, text in results["repeats"].items() if text != texts[name]}
    assert cut == {"passage2"}
    assert len(results["repeats"]["passage2"].split()) == 300
    assert set(results["decontamination"]) == known - {"copy", "leak"}
    assert set(results["mixing"]) <= set(results["decontamination"])


def test_the_whole_run_gives_the_last_stage(run):
    _, results, mixed = run
    assert mixed.select("doc_id").distinct().count() == len(results["mixing"]) > 20
    assert mixed.where(F.length("text") != F.col("n_chars")).count() == 0
