"""Licence detection for file trees, using only built-in DataFrame functions.

Licence files and headers are matched to templates by the cosine similarity of sparse TF-IDF
vectors of unigrams and bigrams. A file that declares no licence inherits one from the nearest
licence file in its own or an ancestor folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from swelter.workspace import checkpoint

LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)(-[^/]*)?(\.(txt|md|rst|lesser))?$"
# A line or paragraph containing one of these is treated as a header, anywhere in the file.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
)
TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)?"


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the licence of each row (``file_id``, ``path``, ``text``); other columns are ignored.

    Returns ``file_id``, ``path``, ``license``, its ``cosine``, the declaring path (``stated_in``),
    and its ``origin``: ``license_file``, ``header`` or ``inherited``. The last four are null if no
    licence applies. Paths are separated by ``/`` and should start with their repository.

    ``templates`` holds (licence, text) pairs. Among multiple matches, "all rights reserved" ranks
    last; the rest rank by highest cosine, then licence sort order. A file with null or empty text
    declares no licence but can inherit one. A file with a null path is excluded from inheritance.
    Rows with the same id and path are treated as one file, and each gets that file's result.
    """
    # Wrap the id and path in a struct to make the join key null-safe.
    files = files.select(F.struct("file_id", "path").alias("file"), "text")
    template_vectors = build_template_vectors(files.sparkSession, templates)
    matches = _score_notices(_extract_notices(files, keywords), template_vectors).where(
        F.col("cosine") >= min_cosine
    )
    ranked_match = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-F.col("cosine")).alias("distance"),
        "license",
        "cosine",
        F.col("file.path").alias("stated_in"),
    )
    best_matches = checkpoint(
        matches.groupBy("file").agg(F.min(ranked_match).alias("own"))
    )

    file_folders = files.select("file", _folder(F.col("file.path")).alias("folder"))
    inherited = _inherit_folder_licenses(
        file_folders.select("folder").distinct(), best_matches
    )
    effective_license = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("own").isNotNull() & _is_license_file(), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    return (
        file_folders.join(checkpoint(inherited), "folder", "left")
        .join(best_matches, "file", "left")
        .select(
            "file.*",
            *[
                effective_license[name].alias(name)
                for name in ("license", "cosine", "stated_in")
            ],
            origin.alias("origin"),
        )
    )


def build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each template ``term``'s ``idf`` and normalised ``postings``."""
    names, texts = (F.lit(list(column)) for column in zip(*templates))
    template_id = F.col("id").cast("int")
    rows = spark.range(len(templates), numPartitions=1).select(
        template_id.alias("template"),
        F.get(names, template_id).alias("license"),
        F.get(texts, template_id).alias("notice"),
    )
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return checkpoint(
        _term_frequencies(rows, "template", "license")
        .coalesce(1)
        .withColumn("idf", 1 + F.log((1 + len(templates)) / (1 + doc_frequency)))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _extract_notices(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Extract each licence file's full text, and any file's lines and paragraphs with a keyword."""

    def has_keyword(text: Column) -> Column:
        return F.exists(
            F.lit([keyword.lower() for keyword in keywords]),
            lambda keyword: text.contains(keyword),
        )

    segments = F.concat(
        F.split("text", r"\n"), F.split("text", r"\n[^\p{L}\p{N}\n]*+\n")
    )
    full_text = F.filter(F.array("text"), lambda _: _is_license_file())
    notices = F.array_union(F.filter(segments, has_keyword), full_text)
    return (
        files.withColumn("text", F.lower("text"))
        .where(_is_license_file() | has_keyword(F.col("text")))
        .select("file", F.explode(notices).alias("notice"))
    )


def _term_frequencies(notices: DataFrame, *keys: str) -> DataFrame:
    """Return each notice ``term`` with its sublinear ``tf``, computed per row without a shuffle."""
    words = F.col("words")
    terms = F.col("terms")
    run_ends = F.col("ends")
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    run_end_or_null = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)
    )

    def to_term_frequency(run_end: Column, run_index: Column) -> Column:
        count = run_end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
        return F.struct(terms[run_end].alias("term"), (1 + F.log(count)).alias("tf"))

    return (
        notices.withColumn(
            "words", F.regexp_extract_all(F.lower("notice"), F.lit(TERM_PATTERN), 0)
        )
        .withColumn("terms", F.sort_array(F.concat(words, F.array_compact(bigrams))))
        .withColumn("ends", F.array_compact(run_end_or_null))
        .select(*keys, F.inline(F.transform(run_ends, to_term_frequency)))
    )


def _score_notices(notices: DataFrame, template_vectors: DataFrame) -> DataFrame:
    """Score each notice by cosine similarity to its closest template, scoring duplicates once."""
    notices = checkpoint(notices.withColumn("digest", F.unhex(F.sha2("notice", 256))))
    terms = _term_frequencies(notices.select("digest", "notice").distinct(), "digest")
    # Out-of-vocabulary terms get the minimum IDF: names and years don't block a match, prose does.
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    # An extra posting with a null licence yields the notice's squared L2 norm as its dot product.
    self_posting = F.struct(
        F.lit(-1).alias("template"),
        F.lit(None).alias("license"),
        tf_idf.alias("weight"),
    )
    is_self_posting = F.col("license").isNull()
    norm = F.sqrt(F.max(F.when(is_self_posting, F.col("product"))))
    # Round so that floating-point summation order can't affect tie-breaking.
    dot_product = F.when(~is_self_posting, F.round("product", 10))
    best_matches = (
        terms.join(F.broadcast(template_vectors), "term", "left")
        .withColumn(
            "postings",
            F.concat(F.coalesce("postings", F.array()), F.array(self_posting)),
        )
        .select("digest", tf_idf.alias("value"), F.inline("postings"))
        .groupBy("digest", "template", "license")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
        .groupBy("digest")
        .agg(
            F.min_by(
                "license", F.struct(is_self_posting, -dot_product, "license")
            ).alias("license"),
            F.round(F.max(dot_product) / norm, 9).alias("cosine"),
        )
    )
    return notices.select("file", "digest").join(checkpoint(best_matches), "digest")


def _inherit_folder_licenses(folders: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Return, for each folder, the match from the nearest licence file in it or an ancestor."""
    folder_licenses = (
        best_matches.where(_is_license_file())
        .groupBy(_folder(F.col("file.path")).alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    depths = F.sequence(F.lit(0), F.array_size("folder"))
    return (
        folders.withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
        .join(checkpoint(folder_licenses), "ancestor")
        .groupBy("folder")
        .agg(F.max_by("declared", "depth").alias("inherited"))
    )


def _folder(path: Column) -> Column:
    """Return a file's parent path as an array of folder names."""
    return F.array_remove(F.regexp_extract_all(path, F.lit("([^/]++)/"), 1), ".")


def _is_license_file() -> Column:
    return F.coalesce(F.col("file.path").rlike(LICENSE_FILE), F.lit(False))
