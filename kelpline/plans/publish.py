"""Publishing the views and the expanded summary as Parquet datasets.

Observation datasets are partitioned by ``provider_key`` (provider with spaces as
underscores) and ``year`` of the sample date; the summary is one unpartitioned dataset.
Each export validates the frame against the published schema before anything is written,
writes Snappy Parquet with a ``_metadata`` summary and a tags sidecar into a new version
folder, and publishes the version only after the data has committed (see ``storage``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelpline.operators import summaries as S
from kelpline.operators import views as V
from kelpline.plans import storage
from kelpline.session import checkpoint_dir, set_aside
from kelpline.sources.tables import Tables

# Allow-lists applied when an export is filtered to indicator parameters.
SENSOR_INDICATORS = (
    "Turbidity",
    "Chlorophyll",
    "Fluorescence adjusted",
    "Chlorophyll Fluorescence Adjusted",
    "Beam Transmission",
    "Chlorophyll Fluorescence",
)
BOTTLE_INDICATORS = (
    "Beam Transmission",
    "Turbidity",
    "Chlorophyll a",
    "Chlorophyll Concentration",
    "Chlorophyll Average",
)

PARTITION_KEYS = ("provider_key", "year")

_SENSOR_TYPES = (
    "area_id string, location_id string, loc_desc string, loc_type string, x_coord double, y_coord double, "
    "srid bigint, coord_sys string, loc_method string, provider string, study_id string, study_name string, "
    "study_loc_id string, sample_doc string, sample_date timestamp_ntz, coll_scheme string, "
    "sample_material string, sample_id string, sample_desc string, upper_depth double, lower_depth double, "
    "depth_units string, comments string, parameter string, meas_method string, replicate string, "
    "result double, units string, detected string, qualifiers string, validator_flags string, "
    "qa_level string, data_quality string, provider_key string, year int"
)
_BOTTLE_TYPES = (
    "area_id string, location_id string, loc_desc string, loc_type string, loc_geom string, x_coord double, "
    "y_coord double, srid bigint, coord_sys string, loc_method string, provider string, study_id string, "
    "study_name string, sample_doc string, sample_date timestamp_ntz, coll_scheme string, "
    "sample_material string, sample_id string, sample_desc string, original_sample_id string, "
    "upper_depth double, lower_depth double, depth_units string, split_type string, sample_no string, "
    "lab string, lab_pkg string, material string, material_analyzed string, labsample string, lab_rep string, "
    "method_code string, method_desc string, chem_class string, cas_rn string, analyte string, "
    "analyte_name string, result double, qualifiers string, lab_flags string, validator_flags string, "
    "detected string, detection_limit double, quantification_limit double, reporting_limit double, "
    "units string, meas_basis string, fraction string, dilution_factor double, data_quality string, "
    "qa_level string, date_analyzed timestamp_ntz, date_extracted timestamp_ntz, doc_file string, "
    "comments string, provider_key string, year int"
)
_SPECIES_TYPES = (
    "area_id string, location_id string, loc_desc string, loc_type string, x_coord double, y_coord double, "
    "srid bigint, coord_sys string, loc_method string, provider string, study_name string, "
    "study_loc_id string, sample_doc string, sample_date timestamp_ntz, coll_scheme string, "
    "sample_material string, sample_id string, sample_desc string, upper_depth double, lower_depth double, "
    "depth_units string, taxon_code string, species string, common_name string, sex string, "
    "life_stage string, parameter string, replicate string, result double, units string, qualifiers string, "
    "comments string, provider_key string, year int"
)
_SUMMARY_TYPES = (
    "provider string, data_type string, document_title string, document_files string, "
    "years_sampled string, coll_scheme string, parameter string, units string, n_measurements bigint, "
    "min double, max double, `25th_percentile` double, median double, `75th_percentile` double"
)


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


@dataclass(frozen=True)
class Dataset:
    name: str  # dataset (table) name under the publishing root
    ddl: str  # published columns, in order, as a DDL string
    partitioned: bool
    sort_within: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)


DATASETS = {
    "ctd": Dataset("CTD", _SENSOR_TYPES, True, V.CANONICAL_ORDER["ctd"]),
    "mooring": Dataset("Mooring", _SENSOR_TYPES, True, V.CANONICAL_ORDER["mooring"]),
    "bottle": Dataset("Bottle", _BOTTLE_TYPES, True, V.CANONICAL_ORDER["bottle"]),
    "species": Dataset(
        "Species_Abundance_Biovolume_Community",
        _SPECIES_TYPES,
        True,
        tuple(k for k in V.CANONICAL_ORDER["species"] if k != "study_id"),
    ),
    "summary": Dataset("Summary", _SUMMARY_TYPES, False, V.CANONICAL_ORDER["summary_expanded"]),
}


@dataclass
class DatasetTags:
    """Descriptive tags recorded with every published dataset."""

    project: str = "Marine water quality monitoring inventory"
    sponsor: str = "Regional monitoring program"
    institutions: str = "Participating monitoring providers"
    contact: str = "data steward"
    technical_contact: str = "data engineering team"
    extra: dict = field(default_factory=dict)

    def for_dataset(self, name: str) -> dict[str, str]:
        tags = {
            "name": name,
            "project": self.project,
            "sponsor": self.sponsor,
            "institutions": self.institutions,
            "contact": self.contact,
            "technical_contact": self.technical_contact,
            "created": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        }
        tags.update(self.extra)
        return tags


def with_partition_keys(df: DataFrame) -> DataFrame:
    """Add ``provider_key`` (spaces to underscores; null stays null) and integer ``year``."""
    return df.withColumn("provider_key", F.replace(F.col("provider"), F.lit(" "), F.lit("_"))).withColumn(
        "year", F.year("sample_date").cast("int")
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in order, cast to its types; a missing column is an error.

    Casting fails on values that do not fit, so a bad frame is rejected before any write.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the published schema: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def dataset_frame(t: Mapping[str, DataFrame], dataset: str, filtered: bool = False) -> DataFrame:
    """The rows of one published dataset, conformed to its schema (lazy)."""
    if dataset in ("ctd", "mooring"):
        view = V.ctd_view(t) if dataset == "ctd" else V.mooring_view(t)
        if filtered:
            view = view.where(F.col("parameter").isin(*SENSOR_INDICATORS))
        df = with_partition_keys(view)
    elif dataset == "bottle":
        view = V.with_ewkt_geometry(V.bottle_view(t))
        if filtered:
            view = view.where(F.col("analyte_name").isin(*BOTTLE_INDICATORS))
        df = with_partition_keys(view)
    elif dataset == "species":
        df = with_partition_keys(V.species_view(t))
    elif dataset == "summary":
        df = S.summary_expanded(t)
    else:
        raise ValueError(f"unknown dataset {dataset!r}; choose from {sorted(DATASETS)} or 'all'")
    return conform(df, DATASETS[dataset].schema)


def publish(
    t: Mapping[str, DataFrame],
    dataset: str,
    root: str,
    *,
    filtered: bool = False,
    tags: DatasetTags | None = None,
) -> DataFrame:
    """Export one dataset under ``root`` and return it read back."""
    spec = DATASETS[dataset]
    df = dataset_frame(t, dataset, filtered)
    return storage.materialize(
        df,
        spec.name,
        root=root,
        partition_by=PARTITION_KEYS if spec.partitioned else (),
        tags=(tags or DatasetTags()).for_dataset(spec.name),
        summary_metadata=True,
        sort_within=spec.sort_within,
    )


def publish_all(
    t: Tables, root: str, *, filtered: bool = False, datasets: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Export bottle, mooring, CTD, species and summary datasets in one run."""
    names = list(datasets or ("bottle", "mooring", "ctd", "species", "summary"))
    for name in names:
        if name not in DATASETS:
            raise ValueError(f"unknown dataset {name!r}")
    # Every dataset joins the same sample context. It is written once, and each export reads only the
    # columns and location types that it needs, while memory stays free for sorting.
    t = t.with_shared("sample_context", set_aside(V.sample_context(t), "sample-context"))
    # Exports run side by side, so that one's last tasks and commit leave no cores idle.
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(lambda name: publish(t, name, root, filtered=filtered), names)))


def refresh(t: Tables, dataset: str, root: str, readings: DataFrame, load: str) -> DataFrame:
    """Add newly loaded sensor ``readings`` to a published dataset, rewriting only the partitions they touch.

    Returns each of these partitions with its rows before and after. A load is added once: when its
    name is known to the newest version, nothing is written and the same report returned. Stopping a
    run leaves the version before it in place.
    """
    spark, spec = t.spark, DATASETS[dataset]
    entry = storage.latest_version(spark, spec.name, root)
    report = f"{spec.name}_{load}_changes"
    if load in (entry["loads"] or ()):
        return storage.read_latest(spark, report, root)
    checkpoint_dir(spark)
    new = dataset_frame(t.with_table("sampmeas", readings), dataset).checkpoint()
    count = F.count(F.lit(1))
    # At most one row for each provider and year.
    gained = {tuple(r)[:2]: r.n for r in new.groupBy(*PARTITION_KEYS).agg(count.alias("n")).collect()}
    before = storage.read_partitions(spark, entry, gained)
    had = {tuple(r)[:2]: r.n for r in before.groupBy(*PARTITION_KEYS).agg(count.alias("n")).collect()}
    rows = [(*key, had.get(key, 0), had.get(key, 0) + n) for key, n in gained.items()]
    changes = spark.createDataFrame(rows, "provider_key string, year int, n_before bigint, n_after bigint")
    changes = storage.materialize(changes, report, root=root)
    if gained:
        storage.write_version(
            before.unionByName(new), spec.name, root=root, partition_by=PARTITION_KEYS, tags=storage.read_tags(spark, entry["path"]),
            summary_metadata=True, sort_within=spec.sort_within, replaces=entry, loads=[*(entry["loads"] or ()), load],
        )
    return changes


def published_path(spark: SparkSession, dataset: str, root: str) -> str:
    return storage.latest_version(spark, DATASETS[dataset].name, root)["path"]


DEFAULT_SUBSET_COLUMNS = ("location_id", "sample_date", "parameter", "result", "units")


def read_published_subset(
    spark: SparkSession,
    root: str,
    provider_keys: Sequence[str],
    year_from: int,
    year_to: int,
    columns: Sequence[str] = DEFAULT_SUBSET_COLUMNS,
    dataset: str = "ctd",
) -> DataFrame:
    """Selected columns of a published dataset for some providers and years.

    The filters are on partition columns, so only the matching folders are read.
    """
    df = storage.read_latest(spark, DATASETS[dataset].name, root)
    keep = df.where(
        F.col("provider_key").isin(*list(provider_keys)) & F.col("year").between(int(year_from), int(year_to))
    )
    return keep.select(*columns, "provider_key", "year")


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in a repeatable order (ascending, nulls last); a top-k, not a sort."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


CTD_ORDER = V.CANONICAL_ORDER["ctd"]
