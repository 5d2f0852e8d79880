"""Extract the main text of web pages with a recurrent network over their blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.html_blocks import split_blocks
from valuecraft.llm.labeller import BlockLabeller, train_labeller
from valuecraft.llm.practice_pages import practice_page

CHARS_AT_ONCE = 8_000_000
PLAIN = ["Read the latest news.", "All rights reserved.", "It was a long day in the city."]


def train_on_practice(pages: DataFrame, practice: int = 1000, max_sampled: int = 200,
                      sampled_chars: int = 20_000) -> BlockLabeller:
    """A labeller trained on ``practice`` pages of many layouts.

    Their sentences come from the first ``sampled_chars`` characters of at most
    ``max_sampled`` pages, chosen by a hash of their id, so that the words are those of
    the table. Without any text, a few fixed sentences serve.
    """
    starts = pages.filter("html IS NOT NULL").select("page_id", F.substring("html", 1, sampled_chars).alias("start"))
    rows = starts.orderBy(F.xxhash64("page_id"), "page_id").limit(max_sampled).select("start").collect()
    texts = [b.text for (page,) in rows for b in split_blocks(page)]
    sentences = sorted({s for t in texts for s in re.split(r"(?<=[.!?]) ", t) if s.split()}) or PLAIN
    random = np.random.default_rng(5)
    made = [practice_page(random, sentences) for _ in range(practice)]
    return train_labeller([page for page in made if page[0]])


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``text`` joins the blocks labelled as main text by single spaces, in page order,
    and is empty for a null or empty page and for one without main text. Only
    ``page_id``, ``url`` and ``html`` are read; repeated rows are extracted each time.
    """
    weights = pages.sparkSession.sparkContext.broadcast(labeller.weights)  # 200 KB

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = BlockLabeller(weights.value)
        for batch in pages:
            sizes = batch.str.len().fillna(0).cumsum()
            parts = []
            for _, part in batch.groupby((sizes // CHARS_AT_ONCE).to_numpy()):
                blocks = [split_blocks(page or "") for page in part]
                parts += [" ".join(b.text for b, main in zip(found, labels) if main)
                          for found, labels in zip(blocks, model.label(blocks))]
            yield pd.Series(parts, dtype=object)
    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, train_on_practice(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
