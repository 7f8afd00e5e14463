"""The feature manifest: the declared schema that training saves and scoring reuses.

A manifest has one entry per feature, with its family (``user_int``,
``item_int``, ``user_dense`` or ``seq``), feature id, declared vocabulary and
width, and for history lists the domain, column prefix and whether it is the
domain's time list. It is small (one row per feature), so it is collected to
the driver and turns into column expressions; it never holds data rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, astuple, dataclass, replace
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

FAMILY_PREFIX = {
    "user_int": "user_int_feats",
    "item_int": "item_int_feats",
    "user_dense": "user_dense_feats",
}

# sections of the compact layout
SECTIONS = ("user_int", "item_int", "user_dense", "seq")

# Maximum kept history length per domain used by the model input.
DEFAULT_MAX_LENS = {"seq_a": 256, "seq_b": 256, "seq_c": 512, "seq_d": 512}

# Vocabularies above this are too large to embed; such features contribute zeros.
DEFAULT_MASK_THRESHOLD = 1_000_000


@dataclass(frozen=True)
class Feature:
    family: str
    fid: int
    vocab: int | None
    dim: int | None
    domain: str | None = None
    prefix: str | None = None
    is_time: bool = False
    ns_group: str | None = None

    @property
    def column(self) -> str:
        if self.family == "seq":
            return f"{self.prefix}_{self.fid}"
        return f"{FAMILY_PREFIX[self.family]}_{self.fid}"


@dataclass(frozen=True)
class Domain:
    name: str
    prefix: str
    time: Feature | None
    sides: tuple[Feature, ...]

    @property
    def time_column(self) -> str | None:
        return self.time.column if self.time else None

    @property
    def side_columns(self) -> list[str]:
        return [f.column for f in self.sides]

    @property
    def columns(self) -> list[str]:
        cols = self.side_columns
        if self.time:
            cols = cols + [self.time.column]
        return cols


class Manifest:
    """Ordered access to the features of a manifest."""

    def __init__(self, features: Iterable[Feature]):
        self.features = tuple(features)
        seen = set()
        for f in self.features:
            key = (f.family, f.fid, f.domain)
            if key in seen:
                raise ValueError(f"feature declared twice: {key}")
            seen.add(key)

    # construction -----------------------------------------------------
    @classmethod
    def from_dataframe(cls, df: DataFrame) -> "Manifest":
        """Collect a manifest table (one row per feature) into a Manifest.

        Rows equal in (family, fid, domain) are copies of one feature, so the
        table is deduplicated on that key first.
        """
        cols = set(df.columns)
        wanted = [c for c in ("family", "fid", "vocab", "dim", "domain", "prefix", "is_time", "ns_group") if c in cols]
        rows = df.select(*wanted).dropDuplicates(["family", "fid", "domain"]).collect()
        feats = []
        for r in rows:
            d = r.asDict()
            feats.append(
                Feature(
                    family=d["family"],
                    fid=int(d["fid"]),
                    vocab=None if d.get("vocab") is None else int(d["vocab"]),
                    dim=None if d.get("dim") is None else int(d["dim"]),
                    domain=d.get("domain"),
                    prefix=d.get("prefix") or (_prefix_of(d["domain"]) if d.get("domain") else None),
                    is_time=bool(d.get("is_time") or False),
                    ns_group=d.get("ns_group"),
                )
            )
        return cls(feats)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        """Read ``to_json`` output, or the compact layout of dataset folders.

        The compact layout lists ``user_int`` and ``item_int`` as [fid, vocab, dim], ``user_dense`` as [fid, dim], and
        under ``seq`` each domain's ``prefix``, ``ts_fid`` (null without a time list) and ``features`` as [fid, vocab]. All
        four sections must be there.
        """
        raw = json.loads(text)
        if "features" in raw:
            return cls(Feature(**f) for f in raw["features"])
        missing = [section for section in SECTIONS if section not in raw]
        if missing:
            raise ValueError(f"the manifest lacks the sections {', '.join(missing)}")
        ints = [Feature(family, *entry) for family in ("user_int", "item_int") for entry in raw[family]]
        dense = [Feature("user_dense", fid, None, dim) for fid, dim in raw["user_dense"]]
        lists = [
            Feature("seq", fid, vocab, None, domain, d["prefix"], is_time=fid == d["ts_fid"])
            for domain, d in raw["seq"].items()
            for fid, vocab in d["features"]
        ]
        return cls(ints + dense + lists)

    def to_json(self) -> str:
        return json.dumps({"features": [asdict(f) for f in self.features]}, sort_keys=True)

    def to_schema_json(self) -> str:
        """The compact layout of dataset folders, which has no feature groups; fails if it can't hold the manifest otherwise."""
        out: dict = {family: [[f.fid, f.vocab, f.dim] for f in self.family(family)] for family in ("user_int", "item_int")}
        out["user_dense"] = [[f.fid, f.dim] for f in self.family("user_dense")]
        out["seq"] = {}
        for f in self.family("seq"):
            domain = out["seq"].setdefault(f.domain, {"prefix": f.prefix, "ts_fid": None, "features": []})
            domain["features"].append([f.fid, f.vocab])
            if f.is_time:
                domain["ts_fid"] = f.fid
        text = json.dumps(out, sort_keys=True)
        if set(Manifest.from_json(text).features) != {replace(f, ns_group=None) for f in self.features}:
            raise ValueError("the compact layout can't hold this manifest: two time lists or prefixes in a domain, or fields out of place")
        return text

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        """One row per feature, as in a manifest table."""
        kind = "family string, fid int, vocab bigint, dim int, domain string, prefix string, is_time boolean, ns_group string"
        return spark.createDataFrame([astuple(f) for f in self.features], kind)

    def with_dense(self, dims: Iterable[int]) -> tuple["Manifest", list[str]]:
        """The manifest with further user dense features of these widths, under the next free feature ids, and their columns."""
        start = max([f.fid for f in self.family("user_dense")], default=0) + 1
        new = [Feature("user_dense", start + i, None, dim) for i, dim in enumerate(dims)]
        return Manifest([*self.features, *new]), [f.column for f in new]

    # queries ----------------------------------------------------------
    def family(self, family: str) -> list[Feature]:
        """Features of one family in ascending fid."""
        return sorted((f for f in self.features if f.family == family), key=lambda f: f.fid)

    def int_features(self) -> list[Feature]:
        return self.family("user_int") + self.family("item_int")

    def domains(self) -> list[Domain]:
        """History domains ordered by name; side features in ascending fid."""
        names = sorted({f.domain for f in self.features if f.family == "seq"})
        out = []
        for name in names:
            feats = [f for f in self.family("seq") if f.domain == name]
            times = [f for f in feats if f.is_time]
            sides = tuple(f for f in feats if not f.is_time)
            prefix = feats[0].prefix or _prefix_of(name)
            out.append(Domain(name, prefix, times[0] if times else None, sides))
        return out

    def domain(self, name: str) -> Domain:
        for d in self.domains():
            if d.name == name:
                return d
        raise KeyError(f"no history domain {name!r} in the manifest")

    def by_column(self, column: str) -> Feature:
        for f in self.features:
            if f.column == column:
                return f
        raise KeyError(f"no feature for column {column!r} in the manifest")

    def columns(self) -> list[str]:
        return [f.column for f in self.features]

    def groups(self) -> dict[str, list[Feature]]:
        """Named int feature groups (``ns_group``), each in ascending fid, by group name order of first use.

        Where no feature names a group, each is a group of its own, under its column name.
        """
        out: dict[str, list[Feature]] = {}
        for f in self.int_features():
            if f.ns_group:
                out.setdefault(f.ns_group, []).append(f)
        if not out:
            return {f.column: [f] for f in self.int_features()}
        return {k: sorted(v, key=lambda f: f.fid) for k, v in out.items()}


def _prefix_of(domain: str) -> str:
    # seq_a -> domain_a_seq
    return f"domain_{domain.split('_', 1)[1]}_seq"


def is_masked(feature: Feature, threshold: int | None = DEFAULT_MASK_THRESHOLD) -> bool:
    """True when an id feature contributes only zeros: empty vocab, or vocab above the threshold."""
    vocab = feature.vocab if feature.vocab is not None else 0
    if vocab <= 0:
        return True
    return threshold is not None and vocab > threshold
