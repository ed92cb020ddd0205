"""Languages with very different amounts of labelled text."""

from pyspark.sql import functions as F

from tillroll.llm.language_id import identify, labelled_samples


def test_a_language_with_one_short_document_leaves_the_others_alone(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "text", "lang")
    # Made up for the test: the only document of a fifth language.
    short = spark.createDataFrame([("one", "dobar dan svima ovde", "sr")], "doc_id string, text string, lang string")
    samples = labelled_samples(docs.withColumn("doc_id", F.col("doc_id").cast("string")).unionByName(short))
    assert len(samples["sr"]) == 20 and min(len(text) for lang, text in samples.items() if lang != "sr") > 10_000

    starts = docs.withColumn("text", F.substr("text", F.lit(1), F.lit(100))).where(r"text RLIKE '(\\pL+\\P{L}+){10}'")
    found = identify(starts, samples).join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert total > 500 and right >= 0.97 * total


def test_new_ids_change_no_prediction(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    found = [
        {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(rows, labelled_samples(rows)).collect()}
        for rows in (docs, docs.withColumn("doc_id", 90_000 - F.col("doc_id")))
    ]
    assert found[0] == {90_000 - i: result for i, result in found[1].items()}
