"""Licences of source files: texts and notices recognised, then inherited from directories.

A file that speaks of licences or rights is compared as a whole with the full
licence texts, by the cosine between a text's word triples and those of them
that the file has, and searched for the usual short notices. A file without a
notice of its own takes the licence found in the licence file of its nearest
ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices by SPDX identifier, as patterns over lower-case words and numbers.
NOTICES = {
    "Apache-2.0": r"apache (?:software )?(?:license )?(?:version |v )?2(?:\.0)?(?!\.)",
    "MIT": r"mit license|license (?:identifier )?mit|(?:licensed|released|distributed) under (?:the )?(?:terms of the )?mit",
    "BSD-2-Clause": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": r"bsd 3 clause|3 clause bsd|bsd (?:style )?license",
    "MPL-2.0": r"(?:mozilla public license|mpl) (?:version |v )?2(?:\.0)?(?!\.)",
}
_GNU = re.compile(
    r"\b(?:version (?P<before>\d(?:\.\d)?) of the )?(?:gnu )?(?:(?P<kind>affero|lesser|library) )?(?:general public license|(?P<short>[al]?)gplv?)\b"
    r"(?: as published by the free software foundation)?(?: either)?(?: [al]?gpl)?(?:(?: v| version)? (?P<after>\d(?:\.\d)?)\b)?"
)
_CREATIVE = re.compile(r"\b(?:cc by|attribution)(?P<terms>(?: (?:nc|sa|nd|non ?commercial|share ?alike|no ?derivatives))*) (?P<version>\d\.\d)\b")
_TERMS = {"noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd"}
_NOTICES = {name: re.compile(rf"\b(?:{pattern})\b") for name, pattern in NOTICES.items()}
RESERVED = "Proprietary"  # all rights reserved, and no licence given
UNKNOWN = "unknown"
LEAST_COSINE = 0.9
_CODE = r"(?!.*\.(?:py|js|ts|jsx|tsx|c|h|cc|cpp|hpp|cs|go|rs|rb|java|kt|scala|php|sh|sql|json|ya?ml|toml|xml|css)$)"
LICENSE_FILES = rf"(?i)^{_CODE}(licen[cs]e|copying|copyright|notice)([._-].*)?$"
# These promise a licence; files of the other names may only list authors.
LICENSE_TEXTS = rf"(?i)^{_CODE}(licen[cs]e|copying)([._-].*)?$"
NOTICE = r"(?i)licen[cs]|copyright|rights\W+reserved|gpl|\bmpl\b|\bbsd\b|\bmit\b|apache|cc.by|attribution"
_TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)?")


def license_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    return {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.lower().replace("licence", "license"))


def _triples(terms: list[str]) -> set[tuple[str, ...]]:
    return set(zip(terms, terms[1:], terms[2:]))


def named_license(words: str) -> str | None:
    """The licence that a notice names first; one with a version goes before one without."""
    found = [(False, m.start(), name) for name, pattern in _NOTICES.items() if (m := pattern.search(words))]
    for m in _GNU.finditer(words):
        kind = m["short"] or {"affero": "a", "lesser": "l", "library": "l"}.get(m["kind"], "")
        version = m["before"] or m["after"]
        # Without a version, any that was ever published may be chosen.
        name = f"{float(version):.1f}" if version else {"a": "1.0", "l": "2.0", "": "1.0"}[kind] + "-or-later"
        found.append((not version, m.start(), f"{kind.upper()}GPL-{name}"))
    for m in _CREATIVE.finditer(words):
        terms = re.sub(r"non commercial|share alike|no derivatives", lambda x: x[0].replace(" ", ""), m["terms"]).split()
        found.append((False, m.start(), "-".join(["CC-BY", *(_TERMS.get(x, x).upper() for x in terms), m["version"]])))
    if found:
        return min(found)[2]
    return RESERVED if "all rights reserved" in words else None


class LicenseIndex:
    """Word triples of full licence texts."""

    def __init__(self, texts: dict[str, str]):
        self._texts = {name: _triples(_terms(text)) for name, text in texts.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence of a file and its cosine; a short notice counts as 1.

        Of several full texts, the one with most triples found and fewest missing counts.
        """
        terms = _terms(text)
        own, found, nearest = _triples(terms), [], 0.0
        for name, triples in self._texts.items():
            shared = len(triples & own)
            cosine = round(math.sqrt(shared / max(1, len(triples))), 9)
            nearest = max(nearest, cosine)
            if cosine >= LEAST_COSINE:
                found.append((2 * shared - len(triples), name, cosine))
        if found:
            return max(found)[1:]
        name = named_license(" ".join(terms))
        return name, 1.0 if name else nearest


def own_licenses(files: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, path, license, cosine) by the text of each file itself; the licence is null if none is recognised."""
    index = LicenseIndex(texts or license_texts())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [index.best(text) if text else (None, 0.0) for text in batch["text"].to_pylist()]
            names, cosines = [name for name, _ in best], [x for _, x in best]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["path"], pa.array(names, pa.string()), pa.array(cosines, pa.float64())], ["doc_id", "path", "license", "cosine"])

    speaking = F.when(F.col("text").rlike(NOTICE), F.col("text"))
    return files.select("doc_id", "path", speaking.alias("text")).mapInArrow(run, "doc_id long, path string, license string, cosine double")


def scan_licenses(files: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """The licence of every file (doc_id, path, text): doc_id, path, license, cosine, found_in.

    ``found_in`` is the path of the file that names the licence: the file
    itself, or the licence file of the nearest ancestor directory. Both are
    null where neither has one, as for files without a path or text. Of
    several licence files in a directory the clearest counts, then the least path.
    A licence file that isn't recognised is ``unknown``, and so are the files
    that take their licence from it.
    """
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.regexp_extract("path", "[^/]*$", 0)
    unknown = F.col("license").isNull() & name.rlike(LICENSE_TEXTS)
    own = own_licenses(files, texts).withColumn("license", F.when(unknown, UNKNOWN).otherwise(F.col("license")))
    best = F.max_by(F.struct("license", "cosine", "path"), F.struct(F.col("license") != UNKNOWN, "cosine", F.transform(F.split("path", ""), lambda x: -F.ascii(x))))
    folders = own.where(F.col("license").isNotNull() & name.rlike(LICENSE_FILES)).groupBy(folder.alias("folder")).agg(best.alias("given"))

    # Directories, not files, look for their ancestors, so the path join is small.
    parts = F.split("folder", "/")
    asking = own.where("license is null and path is not null").select(folder.alias("folder")).distinct()
    above = asking.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("ancestor")))).alias("up"))
    above = above.join(folders.withColumnRenamed("folder", "_folder"), F.col("up.ancestor") == F.col("_folder"))
    nearest = above.groupBy(F.col("folder").alias("_from")).agg(F.max_by("given", "up.depth").alias("given"))

    found = own.join(nearest, own["license"].isNull() & (folder == nearest["_from"]), "left")
    itself = F.col("license").isNotNull()
    pick = lambda field: F.when(itself, F.col(field)).otherwise(F.col(f"given.{field}"))
    return found.select("doc_id", "path", pick("license").alias("license"), pick("cosine").alias("cosine"), pick("path").alias("found_in"))
