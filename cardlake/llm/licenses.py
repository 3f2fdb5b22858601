"""License scans: phrases, and an exact set-similarity join with license notices.

A notice is found where a block of the text holds at least 80% of its
different words.  Words of the notices are ordered by how many documents hold
them, rarest first.  A block that reaches the threshold must hold one of a
notice's rarest few words (prefix filter), enough of its words at all (length
filter), and enough from its rarest shared word on (positional filter); only
documents that pass are cut into overlapping blocks and checked.  Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.lines import LOWER, UPPER
from cardlake.session import shared_dir

CONTAINMENT = 0.8
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of common license notices.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def _spaced(text: Column) -> Column:
    """The text's words in lower case with one blank before, between and after them; one blank if there are none."""
    blanks = F.translate(F.coalesce(text, F.lit("")), UPPER + _SEPARATORS, LOWER + " " * len(_SEPARATORS))
    return F.regexp_replace(F.concat(F.lit(" "), blanks, F.lit(" ")), "  +", " ")


def _count(text: str, part: str) -> str:
    return f"cast((length({text}) - length(replace({text}, '{part}', ''))) / {len(part)} as long)"


def _phrase_columns(phrases: dict[str, str]) -> dict[str, Column]:
    """Places of the phrases in column ``words`` (as made by ``_spaced``)."""
    any_of = "|".join(sorted(phrases, key=len, reverse=True))
    held = " OR ".join(f"contains(words, ' {p} ')" for p in phrases)
    before_first = f"split(words, ' (?:{any_of})(?= )', 2)[0]"
    before_last = f"regexp_extract(words, '(?s)^(.*) (?:{any_of})(?= )', 1)"
    labels = ", ".join(f"if(contains(words, ' {p} '), '{label}', NULL)" for p, label in phrases.items())
    return {
        "n_base": F.expr(f"cast(if({held}, regexp_count(words, ' (?:{any_of})(?= )'), 0) as long)"),
        "first_word": F.expr(f"if({held}, {_count(before_first, ' ')}, NULL)"),
        "last_word": F.expr(f"if({held}, {_count(before_last, ' ')}, NULL)"),
        "base_labels": F.expr(f"if({held}, array_sort(array_distinct(array_compact(array({labels})))), cast(array() as array<string>))"),
    }


def _notice_index(shared: DataFrame, notices: dict[str, list[str]], containment: float) -> DataFrame:
    """One row per notice and prefix word: the notice's words from rarest to most frequent, and how many are needed."""
    known = {r["word"]: r["n"] for r in shared.select(F.explode("shared").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rows = []
    for label, words in notices.items():
        ordered = sorted(set(words), key=lambda w: (known.get(w, 0), w))
        needed = math.ceil(containment * len(ordered))
        rows += [(label, ordered, needed, len(words), at, ordered[at]) for at in range(len(ordered) - needed + 1)]
    return shared.sparkSession.createDataFrame(rows, "label string, ordered array<string>, needed int, n int, at int, word string")


def license_scan(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, notices.

    ``notices`` lists (label, word, containment) for each block that holds a
    notice; ``word`` is where the block starts.  NULL and empty texts have no
    words and no finds; repeated rows stay repeated.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    phrases = phrases or PHRASES
    split = {label: re.findall(r"[a-z0-9]+", text.lower()) for label, text in (notices or NOTICES).items()}
    least = min(math.ceil(containment * len(set(words))) for words in split.values())
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for words in split.values() for w in words})])
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), _spaced(F.col(text_col)).alias("words"))
    scanned = (
        rows.withColumn("shared", F.array_intersect(vocabulary, F.split("words", " ")))
        .select(
            "id", "print", F.expr(f"{_count('words', ' ')} - 1").alias("n_words"),
            *[c.alias(name) for name, c in _phrase_columns(phrases).items()],
            "shared", F.expr(f"if(size(shared) >= {least}, trim(words), NULL)").alias("words"),
        ).checkpoint()
    )
    index = F.broadcast(_notice_index(scanned, split, containment))  # a few rows for each notice
    possible = (
        scanned.where("words IS NOT NULL").select("id", "print", "words", "shared", F.explode("shared").alias("word")).join(index, "word")
        # The rarest shared word stands for the pair, so that it is met once.
        .where("NOT arrays_overlap(slice(ordered, 1, at), shared)")
        .where("size(array_intersect(slice(ordered, at + 1, size(ordered)), shared)) >= needed")
    )
    starts = "sequence(0, greatest(size(split(words, ' ')) - 1, 0), n)"
    blocks = possible.withColumn("list", F.split("words", " ")).select("id", "print", "label", "ordered", "needed", "n", "list", F.explode(F.expr(starts)).alias("start"))
    found = (
        blocks.withColumn("held", F.expr("size(array_intersect(ordered, slice(list, start + 1, 2 * n)))")).where("held >= needed")
        .groupBy(F.col("id").alias("i"), F.col("print").alias("p"))
        .agg(F.array_sort(F.collect_set(F.struct("label", F.col("start").alias("word"), (F.col("held") / F.size("ordered")).alias("containment")))).alias("notices"))
    )
    return scanned.drop("words", "shared").join(found, (F.col("print") == F.col("p")) & F.col("id").eqNullSafe(F.col("i")), "left").drop("i", "p", "print").withColumn(
        "notices", F.coalesce("notices", F.array().cast("array<struct<label:string,word:int,containment:double>>"))
    )


def license_labels(spark, sf_dir: str) -> DataFrame:
    """License phrases and notices of every text in ``documents``; the score is 1 for a phrase, else the best containment."""
    scan = license_scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return scan.select(
        F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.col("notices.label"))), ",").alias("labels"),
        F.expr("if(n_base > 0, 1.0D, coalesce(array_max(notices.containment), 0.0D))").alias("score"),
    )
