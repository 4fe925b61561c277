"""Find license phrases and notices in texts by diagonal voting.

All pairs of neighbouring words of every text are joined to the pairs of the
templates. A hit votes for the diagonal text place - template place; words that
stand as in the template vote for the same one. Notices are often copied with
words put in or left out, which moves the rest to a neighbouring diagonal, so near diagonals
are taken together. A span counts if it holds nearly all words of its template;
one of a short template must hold them all.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A template may lack one word in so many, and its parts may lie so far apart as words may lack.
WORDS_PER_MISS = 8


class Template(NamedTuple):
    """Words to look for, and the label of texts that hold them."""

    label: str
    text: str


#: Names of license families.
PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Versions, and the sentences with which licenses' own texts begin or that they tell to put into files.
NOTICES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by-4.0", "CC BY 4.0"),
    Template("cc-by-sa-4.0", "CC BY-SA 4.0"),
    Template("cc-by-nc-4.0", "CC BY-NC 4.0"),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0 International License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                           "License at http://www.apache.org/licenses/LICENSE-2.0"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def _pairs(spark, templates: Mapping[int, Template]) -> DataFrame:
    """Every pair of words of the templates with its place; the pair of two empty words ends a text."""
    rows = [(-1, 0, 2, "", "")]
    for i, template in templates.items():
        words = re.findall(WORD, template.text.translate(str.maketrans(_UPPER, _LOWER)))
        if len(words) < 2:
            raise ValueError(f"a template needs two words: {template.text!r}")
        rows += [(i, place, len(words), a, b) for place, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "template int, place int, length int, a string, b string")


def find_templates(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """doc_id, n_words and spans for each row of ``docs`` (doc_id, text), null or repeated ids included.

    A span has the template's number in ``templates``, its label, start (number of its first word, from 0), end and
    share, the part of the template's words that it holds; spans are in this order. A-Z are lower-cased.
    Null and empty texts have no words. Only hits and one row per document are shuffled; the pairs
    of the templates are sent to all tasks, so templates are to be few.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    # The numbers hold for one pass over the rows, and there is only one.
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(
        F.regexp_extract_all(lower, F.lit(WORD), 0), F.array(F.lit(""), F.lit(""))).alias("words"))
    count = F.size("words") - 1
    texts = words.select("doc_id", "row", F.posexplode(F.arrays_zip(
        F.slice("words", 1, count).alias("a"), F.slice("words", 2, count).alias("b"))).alias("at", "pair"))
    texts = texts.select("doc_id", "row", "at", F.col("pair.a").alias("_a"), F.col("pair.b").alias("_b"))
    known = _pairs(docs.sparkSession, dict(enumerate(templates)))
    same = (F.xxhash64("_a", "_b") == F.xxhash64("a", "b")) & (F.col("_a") == F.col("a")) & (F.col("_b") == F.col("b"))
    hits = texts.join(F.broadcast(known), same).select(
        "doc_id", "row", "template", "length", "place", (F.col("at") - F.col("place")).alias("diagonal"))

    document, template = ["row", "doc_id"], ["row", "doc_id", "template", "length"]
    votes = hits.repartition("row").groupBy(*template, "diagonal").agg(F.collect_set("place").alias("places"))
    misses = F.floor(F.col("length") / WORDS_PER_MISS)
    near = Window.partitionBy(*template).orderBy(F.col("diagonal") / F.greatest(misses, F.lit(0.5))).rangeBetween(-1, 1)
    together = votes.withColumn("found", F.array_distinct(F.flatten(F.collect_list("places").over(near))))
    held = F.size(F.array_union("found", F.transform("found", lambda p: p + 1)))
    verified = together.withColumn("held", held).where(F.col("held") >= F.col("length") - misses)

    in_order = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > misses, F.lit(True))
    spans = verified.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order)).groupBy(
        *template, "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        (F.max(F.col("diagonal") + F.array_max("places")) + 2).alias("end"),
        (F.max("held") / F.col("length")).alias("share"))
    labels = F.array(*(F.lit(t.label) for t in templates))
    is_span = F.col("template") >= 0
    return spans.groupBy(*document).agg(
        F.max(F.when(~is_span, F.col("start"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(is_span, F.struct(
            "template", F.get(labels, F.col("template")).alias("label"), "start", "end", "share")))).alias("spans")).drop("row")
