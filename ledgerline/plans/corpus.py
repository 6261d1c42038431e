"""Article corpus: profile per category, term document frequencies, TF-IDF features and a
language classifier trained on a fixed split of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.regression import split_flag
from ledgerline.operators.text import (accuracy, confusion_counts, corpus_profile, fit_classifier,
                                       fit_text_features, keywords, term_document_frequency)
from ledgerline.operators.statistics import spread
from ledgerline.session import read_table, run_dir
from ledgerline.sources.files import write_parquet


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "documents"))


def corpus_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return corpus_profile(_docs(spark, root))


def term_document_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    return term_document_frequency(_docs(spark, root))


def text_features(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF vector per document with non-NULL text; the fitted featurizer is saved."""
    docs = _docs(spark, root).filter(F.col("text").isNotNull())
    model = fit_text_features(docs)
    model.write().overwrite().save(run_dir(spark, "text_features") + "/model")
    return model.transform(docs).select("doc_id", "lang", F.size("terms").alias("n_terms"), "features")


def classify_articles(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the language classifier.

    Training rows are the ~80% of documents whose id hash falls outside the test share. The
    fitted model, the accuracy and the confusion counts are written below a fresh run folder.
    """
    out = run_dir(spark, "classify_articles")
    docs = _docs(spark, root).filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    flagged = docs.withColumn("is_test", split_flag("doc_id"))
    model = fit_classifier(flagged.filter(~F.col("is_test")))
    model.write().overwrite().save(f"{out}/model")
    pred = model.transform(flagged.filter(F.col("is_test"))).select("doc_id", "lang", "predicted_lang")
    write_parquet(pred, f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    write_parquet(accuracy(scored), f"{out}/accuracy")
    write_parquet(confusion_counts(scored), f"{out}/confusion")
    return scored


def article_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten terms that tell each article apart from the others of its language."""
    return keywords(_docs(spark, root))


# Expected results stated in DuckDB SQL.
_NOT_WS = r"[^\t\n\x0B\f\r\x{85}\p{Z}]+"
CORPUS_PROFILE_SQL = f"""
SELECT lang, count(*) AS n_docs, avg(w) AS avg_words, min(w) AS min_words, max(w) AS max_words,
       avg(c) AS avg_chars
FROM (SELECT lang, len(regexp_extract_all(text, '{_NOT_WS}')) AS w, length(text) AS c FROM documents) d
GROUP BY lang
"""
TERM_FREQUENCY_SQL = r"""
WITH t AS (SELECT lang, doc_id, lower(unnest(regexp_extract_all(text, '\pL+'))) AS term
           FROM documents WHERE text IS NOT NULL)
SELECT lang, term, count(DISTINCT doc_id) AS doc_freq, count(*) AS term_count FROM t GROUP BY 1, 2
"""
KEYWORDS_SQL = rf"""
WITH f AS ({TERM_FREQUENCY_SQL}),
     c AS (SELECT doc_id, lang, lower(unnest(regexp_extract_all(text, '\pL+'))) AS term FROM documents WHERE text IS NOT NULL),
     w AS (SELECT c.doc_id, c.lang, c.term, count(*) AS term_count,
                  count(*) * ln((any_value(n.n) + 1) / (any_value(f.doc_freq) + 1)) AS weight
           FROM c JOIN f ON f.term = c.term AND f.lang IS NOT DISTINCT FROM c.lang
           JOIN (SELECT lang, count(*) AS n FROM documents WHERE text IS NOT NULL GROUP BY 1) n
             ON n.lang IS NOT DISTINCT FROM c.lang
           GROUP BY 1, 2, 3)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term) AS rank,
       lang, term, term_count, weight
FROM w QUALIFY rank <= 10
"""
