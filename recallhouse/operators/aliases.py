"""Firm keys that probably name the same firm.

Candidates are found by equality alone: a key is joined to what remains of it without
one character or without its last word, and keys that differ in one character are
equal once that character is masked. No pairs of keys are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

#: Shorter names are too alike for one character to be a misprint.
MIN_MISPRINT_CHARS = 8
#: Stands for any character; firm keys have only letters, digits and spaces.
_ANY = "?"


def _each_character(name: str, instead: str) -> Column:
    """All variants of a text with one character replaced by ``instead``."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.lit(instead), F.substring(name, i + 1, F.length(name))))


def alias_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct ``name`` values that probably mean the same firm.

    Two are linked if one character inserted, deleted or replaced turns one into the
    other and both are long enough, or if one is the other, of two words or more, plus a final word.
    """
    none = F.array().cast("array<string>")
    without_last = F.regexp_extract("name", r"^(.* .*) [^ ]*$", 1)
    shorter = F.concat(
        F.when(F.length("name") > MIN_MISPRINT_CHARS, _each_character("name", "")).otherwise(none),
        F.when(without_last != "", F.array(without_last)).otherwise(none))
    reduced = names.select(F.col("name").alias("a"), F.explode(F.array_distinct(shorter)).alias("b"))
    known = reduced.join(names.select(F.col("name").alias("b")), "b", "left_semi").select("a", "b")

    masked = names.where(F.length("name") >= MIN_MISPRINT_CHARS).select(
        "name", F.explode(_each_character("name", _ANY)).alias("mask"))
    # All names under one mask are linked with each other, so the ends of a chain over them suffice.
    first = masked.groupBy("mask").agg(F.min("name").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return known.unionByName(masked.join(first, "mask").select(F.col("name").alias("a"), "b"))


def firm_alias_groups(recalls: DataFrame) -> DataFrame:
    """Each firm key's recalls, and the group of keys that it is connected with.

    Keys are compared without the word 'and'. A group is named for its key with the
    most recalls, the lowest of several.
    """
    words = F.filter(F.split("firm_key", " "), lambda w: (w != "and") & (w != ""))
    keys = recalls.groupBy("firm_key").agg(F.count(F.lit(1)).alias("recalls")).withColumn("name", F.array_join(words, " "))
    components = connected_components(alias_links(keys.select("name").distinct()))
    grouped = keys.join(components, keys["name"] == components["node"], "left").select(
        "firm_key", "recalls", F.coalesce("component", "name").alias("group"))
    groups = grouped.groupBy("group").agg(
        F.min(F.struct((-F.col("recalls")).alias("n"), "firm_key"))["firm_key"].alias("group_key"),
        F.count(F.lit(1)).alias("group_size"), F.sum("recalls").alias("group_recalls"))
    return grouped.join(groups, "group").select("firm_key", "group_key", "recalls", "group_size", "group_recalls")
