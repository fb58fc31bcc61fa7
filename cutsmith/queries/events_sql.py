"""DuckDB reference SQL for the queries in ``cutsmith.queries.events``, using joins between unnested arrays."""

from cutsmith.queries.calibration_sql import correction_fits
from cutsmith.queries.common_sql import PASSES_DEFAULT, clean, selected
from cutsmith.sources.tables import ELECTRON_FIELDS

_KEY = "event_id, file_id, attempt"


def _matching_ctes(events: str) -> str:
    """Build the truth-matching CTEs, ending in ``labelled``: reconstructed electrons labelled by match and parent."""
    d_phi = "e.electron.phi::DOUBLE - c.particle.phi::DOUBLE"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS event_no, * FROM {events}),
    measured AS (
        SELECT * EXCLUDE (reco, truth), unnest(reco) AS electron,
               (generate_subscripts(reco, 1) - 1)::INT AS electron_idx
        FROM numbered),
    particles AS (
        SELECT event_no, {_KEY}, unnest(truth) AS particle, (generate_subscripts(truth, 1) - 1)::INT AS truth_idx
        FROM numbered),
    candidates AS (
        SELECT *, (row_number() OVER (PARTITION BY event_no ORDER BY truth_idx) - 1)::INT AS gen_idx
        FROM particles WHERE abs(particle.pdgid) = 11 AND particle.status = 1),
    pairs AS (
        SELECT event_no, {_KEY}, electron_idx, gen_idx, truth_idx, particle,
               {clean("e.electron.eta::DOUBLE - c.particle.eta::DOUBLE")} AS d_eta,
               {clean(f"{d_phi} - 2 * pi() * floor(({d_phi} + pi()) / (2 * pi()))")} AS d_phi,
               sqrt(d_eta * d_eta + d_phi * d_phi) AS dr
        FROM measured AS e JOIN candidates AS c USING (event_no, {_KEY})),
    nearest AS (
        SELECT * FROM pairs WHERE dr IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_no, electron_idx ORDER BY dr, gen_idx) = 1),
    walks AS (
        SELECT event_no, truth_idx, particle.pdgid AS species, particle AS here, [truth_idx] AS visited FROM candidates
        UNION ALL
        SELECT w.event_no, w.truth_idx, species, p.particle, list_append(visited, p.truth_idx)
        FROM walks AS w JOIN particles AS p ON p.event_no = w.event_no AND p.truth_idx = here.mother_idx
        WHERE here.pdgid = species AND NOT list_contains(visited, p.truth_idx)),
    parents AS (
        SELECT event_no, truth_idx, visited[-1] AS parent_idx, here.pdgid AS parent_pdgid, here.status AS parent_status,
               (len(visited) - 1)::INT AS hops
        FROM walks WHERE here.pdgid IS DISTINCT FROM species),
    labelled AS (
        SELECT measured.*, gen_idx, truth_idx, dr, particle,
               CASE WHEN parent_status = 2 AND abs(parent_pdgid) = 15 THEN 2
                    WHEN parent_status = 2 AND abs(parent_pdgid) > 50 THEN 3 END AS by_parent,
               coalesce(by_parent, (dr <= 0.1e0)::INT, 0) AS status
        FROM measured LEFT JOIN nearest USING (event_no, electron_idx) LEFT JOIN parents USING (event_no, truth_idx))"""


def flat_electrons(events: str) -> str:
    """Build a query that flattens events into labelled electron rows, without the hashed ``row_id``."""
    return f"""{_matching_ctes(events)}
    SELECT {_KEY}, sample_name, written_at, electron_idx, status, pileup.npu::DOUBLE AS npu, ambient.rho::DOUBLE AS rho,
           {", ".join(f"electron.{name}::DOUBLE AS {name}" for name in ELECTRON_FIELDS)}
    FROM labelled"""


DISTINCT_EVENTS = f"(SELECT DISTINCT ON ({_KEY}) * FROM collisions)"
_LATEST_EVENTS = f"""(
    SELECT * FROM {DISTINCT_EVENTS} QUALIFY attempt = max(attempt) OVER (PARTITION BY sample_name, file_id))"""
_IS_TRUE_ELECTRON = "abs(p.pdgid) = 11 AND p.status = 1"
_MATCHING_CTES = _matching_ctes("collisions")

FLAT_ELECTRONS = flat_electrons("collisions")

EVENT_CENSUS = f"""
    SELECT sample_name, count(*) AS n_rows, count(DISTINCT event_id) AS n_events, count(DISTINCT file_id) AS n_files,
           coalesce(sum(len(reco)), 0)::BIGINT AS n_electrons,
           count(*) FILTER (coalesce(len(reco), 0) = 0) AS n_no_electron,
           coalesce(sum(len([p FOR p IN truth IF {_IS_TRUE_ELECTRON}])), 0)::BIGINT AS n_true_electrons,
           coalesce(max(len(reco)), 0)::INT AS max_reco, coalesce(max(len(truth)), 0)::INT AS max_truth,
           avg(pileup.npu) AS mean_npu, avg({clean("ambient.rho")}) AS mean_rho
    FROM collisions GROUP BY sample_name"""

_MISSING_DIRECTION = f"({clean('p.eta')} IS NULL OR {clean('p.phi')} IS NULL)"

VALIDATE_COLLISIONS = f"""
    SELECT {_KEY}, problem, n_items::BIGINT AS n_items
    FROM {DISTINCT_EVENTS} JOIN (SELECT {_KEY}, count(*) AS copies FROM collisions GROUP BY ALL) USING ({_KEY}),
         (VALUES ('repeated', copies - 1),
                 ('no_reco', (reco IS NULL)::INT),
                 ('no_truth', (coalesce(len(truth), 0) = 0)::INT),
                 ('no_pileup', (pileup.npu IS NULL)::INT + ({clean("ambient.rho")} IS NULL)::INT),
                 ('bad_electron', len([1 FOR p IN reco IF {clean("p.pt")} IS NULL OR {_MISSING_DIRECTION}])),
                 ('bad_truth', len([1 FOR p IN truth IF {_IS_TRUE_ELECTRON} AND {_MISSING_DIRECTION}])),
                 ('bad_link', len([1 FOR p, i IN truth IF NOT coalesce(p.mother_idx BETWEEN -1 AND i - 2, false)]))
         ) AS problems(problem, n_items)
    WHERE n_items > 0"""

TRUE_ELECTRONS = f"""{_MATCHING_CTES}
    SELECT {_KEY}, gen_idx, truth_idx, particle.pt::DOUBLE AS pt, particle.eta::DOUBLE AS eta,
           particle.phi::DOUBLE AS phi, particle.pdgid AS pdgid
    FROM candidates"""

OBJECT_PAIRS = f"{_MATCHING_CTES} SELECT {_KEY}, electron_idx, gen_idx, truth_idx, d_eta, d_phi, dr FROM pairs"

NEAREST_MATCH = f"""{_MATCHING_CTES}
    SELECT {_KEY}, electron_idx, gen_idx, truth_idx, dr AS gen_dr, particle.pt::DOUBLE AS gen_pt,
           particle.pdgid AS gen_pdgid
    FROM labelled"""

DISTINCT_PARENT = f"""{_MATCHING_CTES}
    SELECT {_KEY}, truth_idx, parent_idx, parent_pdgid, parent_status, hops
    FROM candidates LEFT JOIN parents USING (event_no, truth_idx)"""

LABEL_MIGRATION = f"""{_MATCHING_CTES}
    SELECT *, n / sum(n) OVER (PARTITION BY sample_name) AS share
    FROM (SELECT sample_name, status, if(dr <= 0.1e0, status, 0) AS strict_status, count(*) AS n
          FROM labelled GROUP BY ALL)"""

MATCHING_CONE_SCAN = f"""{_MATCHING_CTES}
    SELECT sample_name, cone, count(*) AS n_electrons, count(*) FILTER (dr <= cone) AS n_inside,
           count(*) FILTER (dr <= cone AND by_parent IS NULL) AS n_prompt, n_inside / n_electrons AS inside_share
    FROM labelled, unnest([0.02e0, 0.05e0, 0.1e0, 0.2e0, 0.3e0]) AS cones(cone) GROUP BY sample_name, cone"""

EVENTS_TO_EFFICIENCY = f"""
    SELECT sample_name, cls, region, count(*) AS n, count(*) FILTER ({PASSES_DEFAULT}) AS n_passed,
           n_passed / n AS eff, n_passed * any_value(sample_weight) AS passed_w
    FROM {selected(f"({flat_electrons(_LATEST_EVENTS)})")} WHERE region IS NOT NULL GROUP BY sample_name, cls, region"""

EVENTS_TO_CORRECTIONS = correction_fits(f"({FLAT_ELECTRONS})")

UPSERT_NTUPLE_RERUNS = f"""
    SELECT sample_name, {_KEY}, electron_idx, status, pt, eta, rho FROM ({flat_electrons(_LATEST_EVENTS)})"""
