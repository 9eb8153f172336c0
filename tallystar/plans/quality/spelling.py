"""Detect and correct spelling variants that would split one dimension member into several."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.functions import text
from tallystar.operators.constraints import find_unique_violations
from tallystar.operators.joins import Lookup, lookup_join, apply_lookups
from tallystar.runtime import materialize_if_large, stage

Scopes = Mapping[str, Sequence[str]]

# Blocking keys for each name column: two spellings are compared only if they match on these columns.
NAME_SCOPES = {
    "customer_name": ("customer_id",),
    "product_name": ("product_id",),
    "country": (),
    "state": ("country",),
    "city": ("country", "state"),
}

# Distinct locations can have similar names and have no ID, so a typo must be this many times rarer than its correction.
LOCATION_COLUMNS = ("country", "state", "city")
LOCATION_TYPO_RARITY = 10

# A spelling needs this many times the support of another candidate to outrank it despite one more formatting issue.
FORMATTING_ISSUE_ODDS = 4
# Likewise for a name that is one character shorter, since deletions are more common than insertions.
SHORTNESS_ODDS = 2
# Likewise for a name with a unique word, when the other candidate's word also occurs in one other dimension member.
FAMILIARITY_ODDS = 10

_SCOPE_KEYS = ["column_name", "scope"]
_FORM_KEYS = [*_SCOPE_KEYS, "form"]


def find_spelling_variants(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values in each column that differ only in case or spacing, with their most frequent variant."""
    spellings = lines.unpivot([], list(columns), "column_name", "spelling").dropna()
    spelling_counts = spellings.groupBy("column_name", "spelling").agg(
        count("*").alias("line_count")
    )
    # Each window partition holds only the distinct spellings of one name, not its order lines.
    variant_window = Window.partitionBy(
        "column_name", text.normalize_case_and_spaces(col("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("line_count"), "spelling"))
    return (
        spelling_counts.withColumns(
            {
                "usual_spelling": most_frequent.over(variant_window),
                "_variants": count("*").over(variant_window),
            }
        )
        .where("_variants > 1")
        .drop("_variants")
    )


def suggest_spellings(
    lines: DataFrame, scopes: Scopes = NAME_SCOPES, typos: bool = True
) -> DataFrame:
    """Return one row per misspelled name and ``scope``, with a ``suggestion`` and the type of ``difference``.

    ``typing`` covers case, spacing and Unicode normalization, so the names are certain to refer to the same member.
    The spelling used by more customers is preferred, and formatting only decides between similarly common spellings.
    ``typo`` covers missing accents and a single deletion, insertion, substitution or transposition. These suggestions
    also weigh word frequency across other members and may need manual review. Set ``typos=False`` to skip them.
    """
    spelling_counts = stage(_count_spellings(lines, scopes))
    spellings = stage(_find_conflicting_spellings(spelling_counts))
    usage_aggs = F.sum("line_count").alias("form_lines"), F.max("support").alias(
        "form_support"
    )
    forms = stage(
        spellings.groupBy(*_FORM_KEYS).agg(
            *usage_aggs, _canonical_spelling(scopes).alias("best")
        )
    )
    corrections = (
        forms.join(_detect_typos(forms, spelling_counts), _FORM_KEYS, "left")
        if typos
        else forms.withColumn("meant", lit(None))
    )
    return (
        spellings.join(_force_shuffle_join(corrections), _FORM_KEYS)
        .select(
            *_SCOPE_KEYS,
            "spelling",
            "line_count",
            coalesce("meant", "best").alias("suggestion"),
            when(col("meant").isNull(), "typing").otherwise("typo").alias("difference"),
        )
        .where("spelling != suggestion")
    )


def repair_spellings(
    lines: DataFrame, suggestions: DataFrame, scopes: Scopes = NAME_SCOPES
) -> DataFrame:
    """Apply the given ``suggest_spellings`` rows to the order lines without dropping or duplicating any line."""
    suggestions = stage(suggestions)
    scoped_lines = lines.withColumns(
        {f"_scope_{name}": _scope_key(columns) for name, columns in scopes.items()}
    )
    lookups = []
    for name in scopes:
        column_suggestions = materialize_if_large(
            suggestions.where(col("column_name") == name).select(
                "scope", "spelling", "suggestion"
            )
        )
        lookups.append(
            Lookup(
                column_suggestions.toDF(f"_scope_{name}", name, f"_better_{name}"),
                [f"_scope_{name}", name],
            )
        )
    corrected_columns = {name: coalesce(f"_better_{name}", name) for name in scopes}
    return (
        apply_lookups(scoped_lines, lookups)
        .withColumns(corrected_columns)
        .select(*lines.columns)
    )


def _force_shuffle_join(names: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``names`` so that neither side of the join is broadcast.

    Spark estimates size from the compressed files and ignores the growth from exploding each name into its edits.
    Without the hint, it would collect gigabytes on the driver to broadcast a table it estimates to be small.
    """
    return names.hint("merge")


def _scope_key(columns: Sequence[str]) -> Column:
    """Build the scope key string, or null if any part is null. IDs are used as is; location names are normalized."""
    parts = [
        (
            text.normalize_case_and_spaces(col(name))
            if name in LOCATION_COLUMNS
            else col(name)
        )
        for name in columns
    ]
    return when(concat(lit(""), *columns).isNotNull(), concat_ws(" / ", *parts))


def _count_spellings(lines: DataFrame, scopes: Scopes) -> DataFrame:
    """Compute the line count and ``support`` score of each spelling.

    A stored error repeats on every order, so support grows linearly with customers but logarithmically with their lines.
    """
    spelling_structs = [
        struct(
            lit(name).alias("column_name"),
            _scope_key(columns).alias("scope"),
            col(name).alias("spelling"),
        )
        for name, columns in scopes.items()
    ]
    spellings = lines.select("customer_id", inline(array(*spelling_structs))).dropna(
        subset=["scope", "spelling"]
    )
    customer_count = least(
        greatest(approx_count_distinct("customer_id", 0.2), lit(1)), count("*")
    )
    support = customer_count * (1 + log2(count("*") / customer_count))
    return spellings.groupBy(*_SCOPE_KEYS, "spelling").agg(
        count("*").alias("line_count"), support.alias("support")
    )


def _find_conflicting_spellings(spelling_counts: DataFrame) -> DataFrame:
    """Return the spellings of scopes that have more than one, each with its normalized ``form``."""
    # Nearly every ID has a single spelling and needs no comparison.
    conflicting_scopes = materialize_if_large(
        find_unique_violations(spelling_counts, _SCOPE_KEYS).select(*_SCOPE_KEYS)
    )
    normalized_form = text.casefold_nfd(text.normalize_spaces(col("spelling")))
    return lookup_join(
        spelling_counts, conflicting_scopes, _SCOPE_KEYS, "left_semi"
    ).withColumn("form", normalized_form)


def _canonical_spelling(scopes: Scopes) -> Column:
    """Build an aggregate that selects a form's canonical spelling, normalizing its spaces if the form has variants."""
    # All lines with a customer's name come from that one customer, so frequency is no evidence of correctness.
    is_customer_scoped = col("column_name").isin(
        [name for name, columns in scopes.items() if "customer_id" in columns]
    )
    penalty = log(FORMATTING_ISSUE_ODDS) * _count_formatting_issues() - when(
        is_customer_scoped, 0
    ).otherwise(F.log("support"))
    canonical = min_by(
        "spelling",
        struct(
            F.round(penalty, 6),
            _count_formatting_issues(),
            -col("line_count"),
            "spelling",
        ),
    )
    return when(count("*") > 1, text.normalize_spaces(canonical)).otherwise(canonical)


def _count_formatting_issues() -> Column:
    """Count the spacing, capitalization and combining-accent issues in ``spelling``."""
    spelling = col("spelling")
    issue_flags = [
        spelling != text.normalize_spaces(spelling),
        ~spelling.rlike(r"\p{Lu}\p{M}*\p{Ll}"),
        spelling.rlike(r"\p{Ll}\p{Lu}{2}"),
        spelling.rlike(r"\p{IsLatin}\p{M}"),
    ]
    return sum(flag.cast("int") for flag in issue_flags)


def _detect_typos(forms: DataFrame, spelling_counts: DataFrame) -> DataFrame:
    """Return each form that is likely a typo, with its correction in ``meant``."""
    source, target = col("own"), col("target")
    min_frequency_ratio = when(
        col("column_name").isin(*LOCATION_COLUMNS), LOCATION_TYPO_RARITY
    ).otherwise(0)
    best_matches = _find_best_matches(
        stage(_add_plausibility_score(forms, spelling_counts))
    )
    typos = stage(
        best_matches.where(
            (target > source)
            & (target["form_lines"] >= source["form_lines"] * min_frequency_ratio)
        )
    )
    # Skip forms whose target is itself a typo, since they are two edits from any trusted name.
    single_edit_typos = typos.join(
        _force_shuffle_join(typos.select(*_SCOPE_KEYS, source.alias("target"))),
        [*_SCOPE_KEYS, "target"],
        "left_anti",
    )
    return _force_shuffle_join(
        single_edit_typos.select(
            *_SCOPE_KEYS, "own.form", target["best"].alias("meant")
        )
    )


def _add_plausibility_score(forms: DataFrame, spelling_counts: DataFrame) -> DataFrame:
    """Add each form's plausibility score as ``credit``. Words shared by many customers or products are rarely typos."""

    def explode_words(column_name: str) -> Column:
        return explode_outer(
            regexp_extract_all(lower(column_name), lit(r"[\p{L}\p{M}]+"), 0)
        ).alias("word")

    word_keys = ["column_name", "word"]
    word_frequencies = stage(
        spelling_counts.select(*_SCOPE_KEYS, explode_words("spelling"))
        .groupBy(*word_keys)
        .agg(count_distinct("scope").alias("uses"))
    )
    # Words common to both candidates cancel out. The first other scope to use a word adds more than later ones do.
    familiarity = zeroifnull(F.sum(F.log(1 + FAMILIARITY_ODDS * (col("uses") - 1))))
    log_score = (
        familiarity + F.log("form_support") + log(SHORTNESS_ODDS) * length("form")
    )
    plausibility = when(
        col("column_name").isin(*LOCATION_COLUMNS), col("form_lines")
    ).otherwise(F.round(log_score, 6))
    return (
        lookup_join(
            forms.select("*", explode_words("best")), word_frequencies, word_keys
        )
        .groupBy(forms.columns)
        .agg(plausibility.alias("credit"))
    )


def _find_best_matches(forms: DataFrame) -> DataFrame:
    """Match each form (``own``) to the highest-scoring form within one edit (``target``), which may be itself.

    To avoid pairwise comparison, forms are indexed by the hashes of their edits, keeping only the best form per hash.
    Each form then probes the index with the hashes that a form one edit away would have.
    """
    unaccented_name = col("bare")
    candidates = forms.select(
        *_SCOPE_KEYS,
        text.strip_accents(col("form")).alias("bare"),
        struct("credit", "form_lines", "form", "best").alias("own"),
    )

    def explode_hashes(full: Column, shortened: Column) -> DataFrame:
        hashes_by_kind = explode(
            create_map(lit("full"), full, lit("shortened"), shortened)
        ).alias("kind", "hashes")
        return (
            candidates.select(*_SCOPE_KEYS, "own", hashes_by_kind)
            .withColumn("hash", explode("hashes"))
            .drop("hashes")
        )

    exact_hash = array(xxhash64(unaccented_name))
    deletion_hashes = text.deletion_hashes(unaccented_name)
    # Names of nearby locations often differ by one letter, so substitutions are not treated as typos there.
    substitution_hashes = when(
        col("column_name").isin(*LOCATION_COLUMNS), array()
    ).otherwise(text.substitution_hashes(unaccented_name))
    index_entries = explode_hashes(
        full=concat(exact_hash, substitution_hashes), shortened=deletion_hashes
    )
    probes = explode_hashes(
        full=concat(
            exact_hash,
            substitution_hashes,
            deletion_hashes,
            text.transposition_hashes(unaccented_name),
        ),
        shortened=exact_hash,
    )

    join_keys = [*_SCOPE_KEYS, "kind", "hash"]
    best_per_hash = stage(
        index_entries.groupBy(*join_keys).agg(F.max("own").alias("target"))
    )
    return (
        lookup_join(probes, _force_shuffle_join(best_per_hash), join_keys, "inner")
        .groupBy(*_SCOPE_KEYS, "own")
        .agg(F.max("target").alias("target"))
    )
