"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last
return the columns of ``docs``. ``run`` applies them in order, writing each
result as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import language, mixing, packing, secret_scan, simhash
from panelkit.llm.storage import read_table, store

#: Texts in a language that was not learned fit worse than this a letter; those learned from fit 0 on average.
LEAST_FIT = -1.2
#: What a text may fall short of that in all. Short texts cannot be told for sure and stay within it.
SLACK = 25.0

#: Columns that the stages work on; others are set aside, whatever their names.
USED = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """The used columns of ``docs``, and all others in one column."""
    others = [docs[c].alias(c) for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(F.lit(0).alias("no column"), *others).alias("others"))


def put_back(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return changed.select(*(F.col(c) if c in USED else F.col("others")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in languages that no labelled document has."""
    model = language.learn_from_unheld(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if not model.languages and not docs.isEmpty():
        raise ValueError("No language can be learned: label some documents in the column lang")
    scored = language.identify(set_aside(docs), model)
    fits = F.col("letters") * (LEAST_FIT - F.col("fit")) <= SLACK
    return put_back(scored.where((F.col("lang_pred") != language.UNDETERMINED) & fits), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, whether or not ids are missing or shared."""
    return put_back(simhash.one_of_each_group(set_aside(docs)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking secrets; every document stays."""
    return put_back(secret_scan.redact_secrets(set_aside(docs)), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that each source comes near its target size."""
    return put_back(mixing.repeat_documents(set_aside(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, or its pieces, in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns where each piece of the mix is packed."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
