"""License notices in texts by diagonal voting, in Spark functions alone.

Every pair of neighbouring words is hashed and joined with the word pairs of known notices. Hits
that share an offset between text and notice lie on one diagonal and vote for one place.
Diagonals a word or two apart belong to the same, slightly edited notice and are merged. A place
counts once enough of the notice's pairs are found there, compared by the words themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.columns import lower_ascii, matches, whole_text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that count at every place where their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of common license notices (at most 62 words each), found also when edited.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-grant",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gnu-program",
    "this work is licensed under the gnu general public license version": "gnu-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "creative-commons",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
SLACK = 2  # inserted or missing words within a notice
LEAST_COVERED = 0.6  # share of a notice's word pairs that must be found


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start, null without any), base_labels, labels (also of
    notices) and score (covered share of the best place).

    A null text is empty. Repeated rows, also of the same doc_id, each get their own row.
    """
    spark = docs.sparkSession
    rows = []
    for text, label in [*phrases.items(), *notices.items()]:
        words = text.split()
        rows += [(text, label, text in phrases, k, len(words) - 1, *pair) for k, pair in enumerate(zip(words, words[1:]))]
    pairs = spark.createDataFrame(rows, "notice string, label string, base boolean, at int, pairs int, one string, two string")
    hashes = [r[0] for r in pairs.select(F.xxhash64("one", "two")).distinct().collect()]  # a few hundred at most

    text = whole_text()
    words = docs.select("doc_id", F.xxhash64(text).alias("version"), matches(lower_ascii(text), WORD).alias("words"))
    hit = lambda place, one, two: F.struct(place.alias("place"), one.alias("one"), two.alias("two"))
    hits = F.transform("words", lambda w, i: F.when(F.xxhash64(w, F.get("words", i + 1)).isin(hashes), hit(i, w, F.get("words", i + 1))))
    # Place -1 stands for the row itself, so that rows without hits stay and copies can be counted.
    itself = hit(F.lit(-1), *[F.lit(None).cast("string")] * 2)
    found = words.select("doc_id", "version", F.size("words").alias("n_words"), F.inline(F.concat(F.array(itself), F.array_compact(hits))))
    found = found.join(F.broadcast(pairs), ["one", "two"], "left").where("place < 0 OR notice IS NOT NULL")

    row = ["doc_id", "version", "n_words"]
    kind = ["notice", "label", "base", "pairs"]
    diagonals = found.repartition("doc_id", "version").withColumn("start", F.col("place") - F.col("at")).groupBy(*row, *kind, "start").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"),
        F.count("*").alias("copies"))
    order = Window.partitionBy(*row, "notice").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > SLACK, F.lit(False)) | F.col("base")
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(order)).groupBy(*row, *kind, "group").agg(
        F.min("start").alias("start"), (F.bit_count(F.bit_or("votes")) / F.first("pairs")).alias("covered"), F.max("copies").alias("copies"))
    whole = F.col("base") & (F.col("covered") == 1)
    sure = whole | (~F.col("base") & (F.col("covered") >= LEAST_COVERED))
    names = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    result = merged.groupBy(*row).agg(
        F.count_if(whole).alias("n_base"), F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        names(whole).alias("base_labels"), names(sure).alias("labels"), F.coalesce(F.max(F.when(sure, F.col("covered"))), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("notice").isNull(), F.col("copies"))).alias("copies"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return result.withColumn("copy", copies).select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
