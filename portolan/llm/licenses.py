"""Licences of files: stated in their own text, or inherited from a folder above them.

Passages that speak of a licence are compared with short templates by the cosine of
their TF-IDF vectors. A folder has the licence of its licence file or index page, and
a file without a statement has that of the nearest such folder above it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.storage import stored

# Customary short notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
]
SPEAKS_OF_LICENCE = r"(?i)licen[cs]|permission is hereby|redistribution and use|public domain|spdx"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|terms)[^/]*$|/$"
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def _terms(text: str) -> list[str]:
    return re.findall(_TERM, text.lower())


def template_weights() -> list[tuple[int, str, str, float]]:
    """(template, licence, term, weight) of unit length, rarer terms weighing more."""
    rows = []
    for i, (licence, text) in enumerate(TEMPLATES):
        counts = {t: _terms(text).count(t) * term_weight(t) for t in _terms(text)}
        length = math.sqrt(sum(w * w for w in counts.values()))
        rows += [(i, licence, t, w / length) for t, w in counts.items()]
    return rows


def term_weight(term: str) -> float:
    """Inverse document frequency over the templates; unknown terms count like those of three."""
    n = sum(term in _terms(text) for _, text in TEMPLATES)
    return math.log((1 + len(TEMPLATES)) / (n or 3))


def url_path(url: Column) -> Column:
    """Host and path of a web address, without its query and fragment."""
    return F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")


def stated_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """(path, licence, score): the best match of each path's passages that speak of a licence."""
    weights = files.sparkSession.createDataFrame(template_weights(), "template int, licence string, term string, weight double")
    known = F.create_map(*(F.lit(x) for t in sorted({t for _, text in TEMPLATES for t in _terms(text)}) for x in (t, term_weight(t))))
    passages = (files.select("path", F.explode(F.array_distinct(F.filter(F.split("text", "\n"), lambda x: x.rlike(SPEAKS_OF_LICENCE)))).alias("passage"))
                .select("path", "passage", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(_TERM), 0)).alias("term"))
                .groupBy("path", "passage", "term").agg(F.count("*").alias("n"))
                .withColumn("value", F.col("n") * F.coalesce(known[F.col("term")], F.lit(term_weight("")))))
    length = passages.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    scores = (passages.join(F.broadcast(weights), "term").groupBy("path", "passage", "template", "licence")
              .agg(F.sum(F.col("value") * F.col("weight")).alias("dot")).join(length, ["path", "passage"])
              .withColumn("score", F.col("dot") / F.col("length")).filter(F.col("score") >= least))
    best = F.max(F.struct("score", "licence")).alias("best")
    return scores.groupBy("path").agg(best).select("path", "best.licence", "best.score")


def inherited_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """The licence of each of ``files`` (path, text).

    Returns ``files`` without ``text`` and with licence, score and licence_from: the file's
    own path if its text states one, else the nearest folder above it whose licence file or
    index page (a path that ends in ``/``) does. All three are null where there is none, and
    for null paths. They replace columns of the same name. Files with the same path share
    their statements; of equally good matches the last licence by name is taken.
    """
    found = stored(stated_licenses(files.filter("path is not null"), least), "stated-licences")
    folder = F.regexp_replace("path", r"[^/]*$", "")
    folders = (found.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("licence_from"))
               .agg(F.max(F.struct("score", "licence")).alias("inherited")))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    nearest = (files.filter("path like '%/%'").select("path").distinct().select("path", F.explode(above).alias("licence_from"))
               .join(folders, "licence_from").groupBy("path")
               .agg(F.max(F.struct(F.length("licence_from").alias("depth"), "licence_from", "inherited")).alias("near")))
    own = found.select("path", F.struct("licence", "score", F.col("path").alias("licence_from")).alias("own"))
    result = F.coalesce("own", F.when(F.col("near").isNotNull(), F.struct(
        F.col("near.inherited.licence").alias("licence"), F.col("near.inherited.score").alias("score"), F.col("near.licence_from").alias("licence_from"))))
    others = [c for c in files.columns if c not in ("text", "licence", "score", "licence_from")]
    return (files.select("path", F.struct(*others).alias("file")).join(own, "path", "left").join(nearest, "path", "left")
            .withColumn("result", result).select(*(F.col("file")[c].alias(c) for c in others), "result.*"))
