"""Row conversion into model input: labels, cleaned and clipped ids, flat feature
vectors, feature groups, cut and stacked histories, time encodings.

Every operator here is a single projection over the sample rows: no shuffle,
no Python evaluation. Manifest-driven decisions (widths, vocabularies, masks,
truncation policies) are resolved on the driver into literal expressions.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from convspark.functions import ids, sequences, time
from convspark.manifest import DEFAULT_MASK_THRESHOLD, DEFAULT_MAX_LENS, Domain, Feature, Manifest, is_masked
from convspark.sources.samples import ROW_POS


def conversion_label(label_type: Column, training: bool = True) -> Column:
    """1 where ``label_type = 2``, else 0 (null gives 0); all zeros when scoring."""
    if not training:
        return F.lit(0).cast("int")
    return label_type.eqNullSafe(F.lit(2)).cast("int")


def click_label(label_type: Column) -> Column:
    """1 where ``label_type = 1``, else 0 (null gives 0)."""
    return label_type.eqNullSafe(F.lit(1)).cast("int")


def _is_list(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def cleaned(df: DataFrame, column: str) -> Column:
    """A categorical column after cleaning; scalars and lists by their Spark type."""
    c = F.col(column)
    return ids.clean_id_list(c) if _is_list(df, column) else ids.clean_id(c)


def clipped(df: DataFrame, feature: Feature) -> Column:
    """Cleaned, then clipped to the declared vocabulary (length and order kept)."""
    c = cleaned(df, feature.column)
    if _is_list(df, feature.column):
        return ids.clip_id_list(c, feature.vocab)
    return ids.clip_id(c, feature.vocab)


def oob_count(df: DataFrame, feature: Feature) -> Column:
    """Values of the cleaned column at or above the vocabulary (vocab > 0 only)."""
    return ids.count_at_or_above(cleaned(df, feature.column), feature.vocab, _is_list(df, feature.column))


def none_out_of_vocab(count: Column) -> Column:
    """``count`` of out-of-vocabulary values, failing the job where it isn't 0."""
    return F.when(count > 0, F.raise_error(F.lit("id at or above the declared vocabulary"))).otherwise(count)


def feature_slots(df: DataFrame, feature: Feature, threshold: int | None = None) -> Column:
    """The fixed-width slots of an int feature: one per scalar, ``dim`` per list.

    Lists are padded as multi-hot (first ``dim`` ids), then cleaned and clipped.
    With a ``threshold``, a masked feature gives zeros of the same width.
    """
    width = feature.dim or 1
    if threshold is not None and is_masked(feature, threshold):
        return F.array_repeat(ids.zero(), width)
    if _is_list(df, feature.column):
        return ids.clip_id_list(ids.pad_multi_hot(F.col(feature.column), width), feature.vocab)
    return F.array(F.coalesce(ids.clip_id(ids.clean_id(F.col(feature.column)), feature.vocab), ids.zero()))


def flat_ints(df: DataFrame, features: list[Feature], threshold: int | None = None) -> Column:
    parts = [feature_slots(df, f, threshold) for f in features]
    if not parts:
        return ids.empty_long_array()
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def flat_dense(features: list[Feature]) -> Column:
    parts = [ids.pad_dense(F.col(f.column), f.dim or 1) for f in features]
    if not parts:
        return F.array().cast("array<float>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def assemble_features(df: DataFrame, manifest: Manifest, threshold: int | None = None) -> dict[str, Column]:
    """Flat ``user_int``, ``item_int`` and ``user_dense`` vectors in ascending fid."""
    return {
        "user_int": flat_ints(df, manifest.family("user_int"), threshold),
        "item_int": flat_ints(df, manifest.family("item_int"), threshold),
        "user_dense": flat_dense(manifest.family("user_dense")),
    }


def group_features(df: DataFrame, manifest: Manifest, groups: Mapping[str, list[int]] | None = None) -> dict[str, Column]:
    """One flat vector per named feature group; a group naming an unknown fid fails.

    By default the groups are the manifest's ``ns_group`` values; explicit
    ``groups`` map a group name to ``user_int`` / ``item_int`` fids.
    """
    if groups is None:
        resolved = manifest.groups()
    else:
        by_fid: dict[int, list[Feature]] = {}
        for f in manifest.int_features():
            by_fid.setdefault(f.fid, []).append(f)
        resolved = {}
        for name, fids in groups.items():
            feats = []
            for fid in fids:
                if fid not in by_fid:
                    raise KeyError(f"group {name!r} names unknown feature id {fid}")
                feats.extend(by_fid[fid])
            resolved[name] = sorted(feats, key=lambda f: (f.family != "user_int", f.fid))
    return {name: flat_ints(df, feats) for name, feats in resolved.items()}


def equal_chunks(values: Column, chunks: int, kind: str = "long") -> list[Column]:
    """A flat vector of ``kind`` numbers cut into ``chunks`` parts of equal width, zeros filling up the end."""
    width = F.ceil(F.array_size(values) / F.lit(chunks)).cast("int")
    padded = F.concat(values, F.array_repeat(F.lit(0).cast(kind), width * chunks - F.array_size(values)))
    return [F.slice(padded, width * i + 1, width) for i in range(chunks)]


def mask_table(manifest: Manifest, threshold: int | None = DEFAULT_MASK_THRESHOLD) -> list[tuple[str, int, bool]]:
    """(column, vocab, masked) for every id feature and non-time history list."""
    feats = [f for f in manifest.features if f.family in ("user_int", "item_int") or (f.family == "seq" and not f.is_time)]
    return [(f.column, f.vocab if f.vocab is not None else 0, is_masked(f, threshold)) for f in feats]


# histories ---------------------------------------------------------------

def side_matrix(domain: Domain, max_len: int, policy: str, threshold: int | None = DEFAULT_MASK_THRESHOLD) -> Column:
    """The domain's side lists, each cut, cleaned, clipped (masked) and padded to ``L``."""
    rows = []
    for f in domain.sides:
        if threshold is not None and is_masked(f, threshold):
            rows.append(F.array_repeat(ids.zero(), max_len))
            continue
        kept = sequences.cut(F.col(f.column), max_len, policy)
        rows.append(ids.clip_id_list(ids.clean_id_list(sequences.pad_right(kept, max_len)), f.vocab))
    return F.array(*rows) if rows else F.array().cast("array<array<bigint>>")


def side_length(domain: Domain, max_len: int) -> Column:
    """Longest kept side list, at most ``L``; masked lists still count."""
    return sequences.domain_length([F.col(c) for c in domain.side_columns], max_len)


def cut_times(domain: Domain, max_len: int, policy: str) -> Column:
    """The domain's time list cut by its own length and padded with 0 to ``L``."""
    if domain.time is None:
        return F.array_repeat(ids.zero(), max_len)
    return sequences.truncate_sequence(F.col(domain.time_column), max_len, policy)


def history_columns(
    domain: Domain,
    max_len: int,
    policy: str,
    threshold: int | None = DEFAULT_MASK_THRESHOLD,
) -> dict[str, Column]:
    """``seq_X``, ``seq_X_len``, ``seq_X_time_bucket`` and ``seq_X_log_delta`` of one domain."""
    ts = F.col("timestamp")
    times = cut_times(domain, max_len, policy)
    name = domain.name
    return {
        name: side_matrix(domain, max_len, policy, threshold),
        f"{name}_len": side_length(domain, max_len),
        f"{name}_time_bucket": F.transform(times, lambda t: time.time_bucket(ts, t)),
        f"{name}_log_delta": F.transform(times, lambda t: time.log_time_delta(ts, t)),
    }


def featurize(
    df: DataFrame,
    manifest: Manifest,
    policies: Mapping[str, str],
    max_lens: Mapping[str, int] | None = None,
    training: bool = True,
    threshold: int | None = DEFAULT_MASK_THRESHOLD,
    keep: list[str] | None = None,
) -> DataFrame:
    """The whole row conversion as one projection.

    Output: ``keep`` columns (``row_pos`` when present), ``label``, the flat
    vectors, four columns per history domain and the calendar features.
    """
    max_lens = dict(DEFAULT_MAX_LENS if max_lens is None else max_lens)
    cols: dict[str, Column] = {}
    keep = keep if keep is not None else ([ROW_POS] if ROW_POS in df.columns else [])
    for k in keep:
        cols[k] = F.col(k)
    label_src = F.col("label_type") if "label_type" in df.columns else F.lit(None).cast("int")
    cols["label"] = conversion_label(label_src, training)
    cols.update(assemble_features(df, manifest, threshold))
    for domain in manifest.domains():
        cols.update(history_columns(domain, max_lens[domain.name], policies[domain.name], threshold))
    ts = F.col("timestamp")
    cols["hour_of_day"] = time.hour_of_day(ts)
    cols["day_of_week"] = time.day_of_week(ts)
    return df.select(*[c.alias(n) for n, c in cols.items()])
