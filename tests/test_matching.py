"""Tests for truth matching against manually computed results."""

import math

import pytest
from cutsmith.operators.matching import (
    NtupleSpec,
    build_ntuple,
    distinct_parents,
    electron_pairs,
    matched_electrons,
)
from tests.support import (
    NAN,
    electron,
    make_event,
    make_events_df,
    make_particle,
    collect_sorted_rows,
)

BOSON = make_particle(23, 62)
TAU = make_particle(-15, 2)
HADRON = make_particle(-511, 2)

# name: (electron, truth particles, match distance, label, label when a match inside the cone is required)
CASES = {
    "inside the cone": (
        electron(),
        [BOSON, make_particle(mother=0, eta=0.0625)],
        0.0625,
        1,
        1,
    ),
    "outside the cone": (
        electron(),
        [BOSON, make_particle(mother=0, eta=0.5)],
        0.5,
        0,
        0,
    ),
    "on the cone": (
        electron(),
        [BOSON, make_particle(mother=0, eta=0.125)],
        0.125,
        1,
        1,
    ),
    "phi wraps": (
        electron(phi=3.125),
        [make_particle(phi=-3.125)],
        2 * math.pi - 6.25,
        1,
        1,
    ),
    "tau above a copy": (
        electron(),
        [TAU, make_particle(11, 23, 0), make_particle(mother=1)],
        0,
        2,
        2,
    ),
    "hadron outside the cone": (
        electron(),
        [HADRON, make_particle(mother=0, eta=0.5)],
        0.5,
        3,
        0,
    ),
    "hadron that did not decay": (
        electron(),
        [make_particle(511, 1), make_particle(mother=0)],
        0,
        1,
        1,
    ),
    "nearest wins": (
        electron(),
        [TAU, make_particle(eta=0.0625), make_particle(mother=0, eta=0.03125)],
        0.03125,
        2,
        2,
    ),
    "first of equals wins": (
        electron(),
        [TAU, make_particle(mother=0, phi=-0.0625), make_particle(phi=0.0625)],
        0.0625,
        2,
        2,
    ),
    "candidate without a direction": (
        electron(),
        [make_particle(eta=NAN), make_particle(phi=None), make_particle(eta=1)],
        1,
        0,
        0,
    ),
    "electron without a direction": (
        electron(eta=NAN),
        [TAU, make_particle(mother=0)],
        None,
        0,
        0,
    ),
    "null electron": (None, [make_particle()], None, 0, 0),
    "no stable electron": (
        electron(),
        [BOSON, make_particle(status=2), None],
        None,
        0,
        0,
    ),
    "empty truth": (electron(), [], None, 0, 0),
    "null truth": (electron(), None, None, 0, 0),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    events_df = make_events_df(
        spark,
        *(
            make_event(i, [case[0]], case[1], sample=name)
            for i, (name, case) in enumerate(CASES.items())
        )
    )
    distances = dict(
        matched_electrons(events_df).select("sample_name", "matched.gen_dr").collect()
    )
    labels = [
        dict(
            build_ntuple(events_df, NtupleSpec(0.125, strict, ["pt"]))
            .select("sample_name", "status")
            .collect()
        )
        for strict in (False, True)
    ]
    return {name: (distances[name], labels[0][name], labels[1][name]) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_match_distance_and_labels(outcomes, name):
    assert outcomes[name] == pytest.approx(CASES[name][2:])


def test_distinct_parents_traverses_decay_tree(spark):
    copies = [make_particle(status=23, mother=i) for i in range(300)]
    cases = {
        "long chain": ([HADRON, *copies, make_particle(mother=300)], (0, -511, 2, 301)),
        "mother listed later": ([make_particle(mother=1), TAU], (1, -15, 2, 1)),
        "opposite sign differs": (
            [make_particle(-11, 2), make_particle(mother=0)],
            (0, -11, 2, 1),
        ),
        "null species differs": (
            [make_particle(None, 2), make_particle(mother=0)],
            (0, None, 2, 1),
        ),
        "null entry differs": ([None, make_particle(mother=0)], (0, None, None, 1)),
        "least species code": (
            [make_particle(-(2**31), 2), make_particle(mother=0)],
            (0, -(2**31), 2, 1),
        ),
        "root": ([make_particle()], (None,) * 4),
        "null link": ([TAU, make_particle(mother=None)], (None,) * 4),
        "link out of range": ([TAU, make_particle(mother=2)], (None,) * 4),
        "negative link": ([TAU, make_particle(mother=-2)], (None,) * 4),
        "own mother": ([TAU, make_particle(mother=1)], (None,) * 4),
        "loop further up": (
            [make_particle(11, 2, 1), make_particle(11, 2, 0), make_particle(mother=1)],
            (None,) * 4,
        ),
    }
    events_df = make_events_df(
        spark,
        *(make_event(i, truth=truth) for i, (truth, _) in enumerate(cases.values()))
    )
    actual = collect_sorted_rows(
        distinct_parents(events_df),
        "event_id",
        "parent_idx",
        "parent_pdgid",
        "parent_status",
        "hops",
    )
    assert dict(zip(cases, (row[1:] for row in actual))) == {
        name: parent for name, (_, parent) in cases.items()
    }


def test_distinct_parents_resolves_chains_of_varying_length(spark):
    def make_chain(hops):
        return [
            TAU,
            *(make_particle(status=23, mother=i) for i in range(hops - 1)),
            make_particle(mother=hops - 1),
        ]

    events_df = make_events_df(
        spark, *(make_event(hops, truth=make_chain(hops)) for hops in range(1, 70))
    )
    assert collect_sorted_rows(distinct_parents(events_df), "event_id", "hops") == [
        (hops, hops) for hops in range(1, 70)
    ]


def test_electron_pairs_are_built_per_event_and_preserve_indices(spark):
    events_df = make_events_df(
        spark,
        make_event(
            1,
            [electron(eta=1), electron(eta=None)],
            [BOSON, make_particle(eta=0.25), make_particle(-11, eta=2)],
        ),
        make_event(2, [electron()], None),
        make_event(3, None, [make_particle()]),
    )
    pairs_df = electron_pairs(events_df)
    assert collect_sorted_rows(
        pairs_df,
        "event_id",
        "electron_idx",
        "gen_idx",
        "truth_idx",
        "d_eta",
        "d_phi",
        "dr",
    ) == [
        (1, 0, 0, 1, 0.75, 0, 0.75),
        (1, 0, 1, 2, -1, 0, 1),
        (1, 1, 0, 1, None, 0, None),
        (1, 1, 1, 2, None, 0, None),
    ]


def test_ntuple_repeats_selected_event_fields_for_each_electron(spark):
    events_df = make_events_df(
        spark,
        make_event(1, [electron(pt=12, iseb=True), electron(pt=50)], npu=7),
        make_event(2, []),
    )
    ntuple_df = build_ntuple(
        events_df,
        NtupleSpec(
            electron_fields=["pt", "iseb"], event_fields={"Pileup.n": "pileup.npu"}
        ),
    )
    assert ntuple_df.columns[-3:] == ["Pileup.n", "pt", "iseb"]
    assert collect_sorted_rows(
        ntuple_df, "electron_idx", "`Pileup.n`", "pt", "iseb"
    ) == [(0, 7, 12, 1), (1, 7, 50, None)]
    assert ntuple_df.select("row_id").distinct().count() == 2
