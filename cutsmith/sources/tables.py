"""Input tables, their schemas, and helpers for reading and writing partitioned Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutsmith.operators.working_points import WORKING_POINTS_SCHEMA

# Flat electron tables are partitioned by sample.
BY_SAMPLE = ("sample_name",)

# Per-electron measurement fields, in schema order.
ELECTRON_FIELDS = (
    *"""
    pt eta phi m
    hovere sigmaietaieta detain dphiin ooemoop r9 missinghits ecaliso hcaliso trackiso
    rechitzerosuppression ietaorix iphioriy iseb nclusters ncrystals crystalid
    correcalenergyerror preshowerenergy rawenergy smaj smin
    trackfbrem besttrack_charge besttrack_chi2overndf besttrack_d0 besttrack_dz besttrack_eta besttrack_etamode
    besttrack_pmode besttrack_phi besttrack_phimode besttrack_pt besttrack_qoverpmodeerror
    showere1x5 showere2ndmax showere2x5bottom showere2x5left showere2x5max showere2x5right showere2x5top showere5x5
    showerebottom showereleft showeremax showereright showeretop
    """.split(),
    *(f"showeredep{crystal}" for crystal in range(25)),
)
# Raw events store every measurement as a float, except these.
_RAW_TYPES = {
    **dict.fromkeys(("rechitzerosuppression", "iseb"), "boolean"),
    **dict.fromkeys(
        "missinghits ietaorix iphioriy nclusters ncrystals crystalid besttrack_charge".split(),
        "int",
    ),
}

EVENTS_SCHEMA = f"""
    event_id bigint, sample_name string, file_id bigint, attempt int, written_at timestamp,
    pileup struct<npu: int>, ambient struct<rho: float>,
    reco array<struct<{", ".join(f"{name}: {_RAW_TYPES.get(name, 'float')}" for name in ELECTRON_FIELDS)}>>,
    truth array<struct<pt: float, eta: float, phi: float, mass: float, pdgid: int, status: int, mother_idx: int>>"""
ELECTRONS_SCHEMA = f"""
    row_id bigint, sample_name string, file_id bigint, written_at timestamp,
    {", ".join(f"{name} double" for name in ("status", "npu", "rho", *ELECTRON_FIELDS))}"""
CATALOG_SCHEMA = "sample_name string, cls string, sample_weight double, max_files int"
CUT_VARIABLES_SCHEMA = (
    "tag string, variable string, direction string, min_value double, max_value double"
)
CANDIDATES_SCHEMA = """
    candidate_id bigint, region string, tag string,
    cuts array<struct<variable: string, direction: string, threshold: double>>"""


@dataclass(frozen=True)
class Tables:
    """Input tables stored in one directory, each at ``<name>.parquet``.

    The two flat tables infer their schema from the files, so a missing column raises an error instead of being read as
    nulls. All other tables use an explicit schema.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def collisions(self) -> DataFrame:
        """Nested raw events, as delivered."""
        return self._read("collisions", EVENTS_SCHEMA)

    @cached_property
    def electrons(self) -> DataFrame:
        """Flat rows with a truth label, one per electron."""
        return self._read("electrons")

    @cached_property
    def prepared_electrons(self) -> DataFrame:
        """Weighted rows with region, split and class."""
        return self._read("prepared_electrons")

    @cached_property
    def sample_catalog(self) -> DataFrame:
        """The samples in each class, with their weight and file limit."""
        return self._read("sample_catalog", CATALOG_SCHEMA)

    @cached_property
    def corrections(self) -> DataFrame:
        """Active corrections, as step functions of |eta|."""
        return self._read(
            "corrections",
            "correction string, edges array<double>, factors array<double>",
        )

    @cached_property
    def correction_files(self) -> DataFrame:
        """Archived correction sets as raw text."""
        return self._read("correction_files", "set_id bigint, body string")

    @cached_property
    def working_points(self) -> DataFrame:
        """Named sets of cut windows."""
        return self._read("working_points", WORKING_POINTS_SCHEMA)

    @cached_property
    def wp_files(self) -> DataFrame:
        """Uploaded working-point files as raw text."""
        return self._read(
            "wp_files",
            "upload_id bigint, source string, region string, saved_at timestamp, body string",
        )

    @cached_property
    def cut_variables(self) -> DataFrame:
        """Variable sets for training, with each variable's cut direction and search bounds."""
        return self._read("cut_variables", CUT_VARIABLES_SCHEMA)

    @cached_property
    def cut_candidates(self) -> DataFrame:
        """Candidate threshold vectors."""
        return self._read("cut_candidates", CANDIDATES_SCHEMA)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and return the written rows."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema, partition_by)


def read_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read partitioned Parquet, restoring the original columns, column order and types.

    Partition paths do not distinguish empty strings from nulls. The names used as partition values are never null, so
    nulls are read back as empty strings.
    """
    rows = spark.read.schema(schema).parquet(path)
    return (
        rows.fillna("", list(partition_by)).to(schema.toNullable())
        if partition_by
        else rows
    )
