"""Match reconstructed electrons to their event's truth decay tree and flatten events to labelled rows.

All operations use array functions within a single event row, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cutsmith.functions.kinematics import delta_eta, delta_phi, delta_r
from cutsmith.functions.numeric import NAN, nan_to_null
from cutsmith.functions.sql import aliased_columns, number, quote
from cutsmith.operators.columns import with_columns

EVENT_KEY = ("event_id", "file_id", "attempt")

# Truth labels, stored in the `status` column of the flattened output.
UNMATCHED = 0
PROMPT = 1
FROM_TAU = 2
FROM_HADRON = 3

# PDG IDs (signed by charge; hadron IDs are above LAST_ELEMENTARY) and generator status codes.
ELECTRON, TAU, LAST_ELEMENTARY = 11, 15, 50
STABLE, DECAYED = 1, 2


@dataclass(frozen=True)
class NtupleSpec:
    """Truth-labelling settings and the fields to include in the flattened output."""

    cone: float = 0.1
    require_match: bool = False
    electron_fields: Sequence[str] | None = None
    event_fields: Mapping[str, str] = field(
        default_factory=lambda: {"npu": "pileup.npu", "rho": "ambient.rho"}
    )


def is_true_electron(pdgid: str, status: str) -> str:
    """Build a SQL predicate for stable electrons and positrons, the only truth particles eligible for matching."""
    return f"({pdgid} IN ({ELECTRON}, -{ELECTRON}) AND {status} = {STABLE})"


def truth_label(cone: str, *, require_match: bool = False) -> str:
    """Build the SQL expression that assigns a truth label to a ``matched_electrons`` row.

    A decayed tau or hadron parent sets the label at any distance, unless ``require_match`` restricts it to the cone.
    """
    in_cone = f"coalesce(matched.gen_dr <= {cone}, false)"
    from_decay = f"parent.status = {DECAYED}" + (
        f" AND {in_cone}" if require_match else ""
    )
    return f"""CASE
        WHEN {from_decay} AND parent.pdgid IN ({TAU}, -{TAU}) THEN {FROM_TAU}
        WHEN {from_decay} AND parent.pdgid NOT BETWEEN -{LAST_ELEMENTARY} AND {LAST_ELEMENTARY} THEN {FROM_HADRON}
        WHEN {in_cone} THEN {PROMPT}
        ELSE {UNMATCHED} END"""


def electron_fields(events_df: DataFrame) -> list[str]:
    """Return the field names of the reconstructed electron struct."""
    return events_df.schema["reco"].dataType.elementType.names


def true_electrons(events_df: DataFrame) -> DataFrame:
    """Return one row per stable truth electron, with its index among the candidates and in the full truth array."""
    return (
        _with_candidates(events_df)
        .selectExpr(*EVENT_KEY, "posexplode(candidates) AS (gen_idx, candidate)")
        .select(*EVENT_KEY, "gen_idx", "candidate.*")
    )


def electron_pairs(events_df: DataFrame) -> DataFrame:
    """Return all pairs of reconstructed and stable truth electrons within each event, with their delta R."""
    pairs_df = (
        _with_candidates(events_df, fields=())
        .selectExpr(
            *EVENT_KEY, "candidates", "posexplode(reco) AS (electron_idx, electron)"
        )
        .selectExpr(
            *EVENT_KEY,
            "electron_idx",
            "electron",
            "posexplode(candidates) AS (gen_idx, candidate)",
        )
    )
    delta_cols = aliased_columns(
        d_eta=nan_to_null(delta_eta("electron.eta", "candidate.eta")),
        d_phi=nan_to_null(delta_phi("electron.phi", "candidate.phi")),
    )
    deltas_df = pairs_df.select(
        *EVENT_KEY, "electron_idx", "gen_idx", "candidate.truth_idx", *delta_cols
    )
    return with_columns(deltas_df, dr=delta_r("d_eta", "d_phi"))


def distinct_parents(events_df: DataFrame) -> DataFrame:
    """Find each stable truth electron's first ancestor with a different PDG ID; null for broken or cyclic links."""
    lineages = f"transform(candidates, c -> struct(c.truth_idx, {_distinct_parent('c')} AS parent))"
    parent_cols = aliased_columns(
        parent_idx="parent.idx",
        parent_pdgid="parent.pdgid",
        parent_status="parent.status",
    )
    return (
        _with_candidates(events_df)
        .selectExpr(*EVENT_KEY, f"inline({lineages})")
        .select(*EVENT_KEY, "truth_idx", *parent_cols, "parent.hops")
    )


def matched_electrons(
    events_df: DataFrame, fields: Sequence[str] | None = None, outer: bool = False
) -> DataFrame:
    """Return one row per reconstructed electron, with the event columns, ``electron_idx`` and three structs.

    ``electron`` holds eta, phi and ``fields`` (all by default; listing them enables column pruning). ``matched`` is the
    nearest stable truth electron at any distance, the first on a tie, and ``parent`` is its first ancestor with a
    different PDG ID. With ``outer``, an event without electrons produces one row in which all four are null.
    """
    distance = delta_r(delta_eta("eta", "c.eta"), delta_phi("phi", "c.phi"))
    sort_key = f"struct(coalesce({distance}, {NAN}) AS gen_dr, k AS gen_idx)"
    nearest = f"zip_with(reco.eta, reco.phi, (eta, phi) -> array_min(transform(candidates, (c, k) -> {sort_key})))"
    truth_fields = ", ".join(
        f"candidates[m.gen_idx].{name} AS {name}"
        for name in ("truth_idx", "pt", "pdgid")
    )
    match = f"IF(isnan(m.gen_dr), NULL, struct(m.gen_dr, m.gen_idx, {truth_fields}))"
    matches = f"IF(size(candidates) > 0, transform({nearest}, m -> {match}), NULL)"
    parents = f"transform(matches, m -> IF(m IS NULL, NULL, {_distinct_parent('m')}))"

    per_event_df = with_columns(
        with_columns(_with_candidates(events_df, fields), matches=matches),
        parents=parents,
    )
    return per_event_df.selectExpr(
        "*", f"posexplode{'_outer' * outer}(reco) AS (electron_idx, electron)"
    ).selectExpr(
        *(quote(name) for name in events_df.columns if name not in ("reco", "truth")),
        "electron_idx",
        "electron",
        "get(matches, electron_idx) AS matched",
        "get(parents, electron_idx) AS parent",
    )


def build_ntuple(
    events_df: DataFrame,
    spec: NtupleSpec = NtupleSpec(),
    mark_empty_events: bool = False,
) -> DataFrame:
    """Flatten batch or streaming events to one labelled row per electron, casting all measurements to double.

    ``row_id`` is a hash of the electron's key columns, so it is stable across runs and duplicate events.
    ``mark_empty_events`` adds a row with a null ``electron_idx`` for each event without electrons, for event counting.
    """
    fields = spec.electron_fields or electron_fields(events_df)
    matched_df = matched_electrons(events_df, spec.electron_fields, mark_empty_events)
    # Cast the whole struct instead of each field to keep the generated method small enough for the JVM to compile.
    double_schema = ", ".join(
        f"{quote(name)}: double"
        for name in matched_df.schema["electron"].dataType.names
    )
    return with_columns(
        matched_df, electron=f"CAST(electron AS struct<{double_schema}>)"
    ).selectExpr(
        f"xxhash64(sample_name, {', '.join(EVENT_KEY)}, electron_idx) AS row_id",
        *EVENT_KEY,
        "sample_name",
        "written_at",
        "electron_idx",
        f"{truth_label(number(spec.cone), require_match=spec.require_match)} AS status",
        *(
            f"double({source}) AS {quote(name)}"
            for name, source in spec.event_fields.items()
        ),
        *(f"electron.{quote(name)}" for name in fields),
    )


def _with_candidates(
    events_df: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add ``candidates`` (the event's stable truth electrons) and ``longest_chain`` (a bound on traversal depth)."""
    if fields is not None:
        reco_fields = ", ".join(
            f"reco.{quote(name)}" for name in dict.fromkeys(["eta", "phi", *fields])
        )
        events_df = with_columns(events_df, reco=f"arrays_zip({reco_fields})")
    candidate = "struct(i AS truth_idx, double(p.pt) AS pt, double(p.eta) AS eta, double(p.phi) AS phi, p.pdgid)"
    is_candidate = is_true_electron("p.pdgid", "p.status")
    return with_columns(
        events_df,
        candidates=f"array_compact(transform(truth, (p, i) -> IF({is_candidate}, {candidate}, NULL)))",
        longest_chain=f"size(truth) - size(array_remove(array_remove(truth.pdgid, {ELECTRON}), -{ELECTRON}))",
    )


def _distinct_parent(start: str) -> str:
    """Build SQL that follows mother links from ``start`` (a struct with truth_idx and pdgid) until the PDG ID changes.

    IDs are compared including sign. ``aggregate`` cannot exit early, so the traversal runs in batches of 2, 4, 8, ...
    steps and skips the remaining batches once done. An unchanged ID after ``longest_chain`` steps indicates a cycle.
    """
    current = "get(truth, walk.idx)"
    same_pdgid = f"{current}.pdgid = {start}.pdgid"
    step_expr = f"IF({same_pdgid}, struct({current}.mother_idx AS idx, walk.hops + 1 AS hops), walk)"
    batch_expr = f"aggregate(array_repeat(0, shiftleft(2, leg_no)), walk, (walk, unused) -> {step_expr})"
    return f"""aggregate(
        sequence(0, int(log2(longest_chain))),
        struct({start}.truth_idx AS idx, 0 AS hops),
        (walk, leg_no) -> IF({same_pdgid}, {batch_expr}, walk),
        walk -> IF(
            walk.idx BETWEEN 0 AND size(truth) - 1 AND {current}.pdgid IS DISTINCT FROM {start}.pdgid,
            struct(walk.idx, {current}.pdgid AS pdgid, {current}.status AS status, walk.hops),
            NULL))"""
