"""Tests for the diagnosis jobs. All LLM replies, including malformed ones, are synthetic."""

from linepulse.plans import diagnosis, diagnosis_sql
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import small_tables
from tests import awkward
from tests.building import (
    at,
    by,
    records,
    report,
    series,
    make_long_named_causes,
    write_table,
)
from tests.comparing import assert_matches_sql, connect


def _make_reply(members: str) -> str:
    return (
        '{"diagnostic": {"cause_principale": "Att\\u00e9nuation", "probabilites": {'
        + members
        + "}}}"
    )


def _write_replies(data_dir, replies):
    rows = [
        {
            "reply_id": id_,
            "score_id": id_,
            "family": "fibre",
            "device_id": f"box {id_}",
            "received_at": at(),
            "raw_response": text,
        }
        for id_, text in enumerate(replies)
    ]
    write_table(data_dir, "diagnosis_replies", rows)


def scripted_client():
    """Return a stub LLM client that fails on its first call and only diagnoses critical devices."""
    failures = [ConnectionError("busy")]

    def complete(prompts):
        if failures:
            raise failures.pop()
        return [
            _make_reply("") if "classé Critique" in prompt else "Aucune idée."
            for prompt in prompts
        ]

    return complete


def test_summaries_preserve_key_order_and_number_formatting(spark, data, output):
    members = '"z": {"nom": "old"}, "a": {"probabilite": 1E1}, "m": [], "z": {"nom": "B", "probabilite": 45.50}'
    _write_replies(
        data,
        [
            _make_reply(members),
            _make_reply(""),
            _make_reply('"a": {"probabilite": 01}'),
        ],
    )
    summaries_df = diagnosis.diagnosis_summary(spark, data, output).select(
        "summary", "causes"
    )
    assert dict(summaries_df.collect()) == {"B (45.50) | ? (1E1) | ? (?)": 3, "": 0}
    assert report(output, "diagnosis_summary") == {
        "families": [{"family": "fibre", "parsed": 2, "unparsed": 1}]
    }


def test_parsing_requires_a_single_strict_json_object(spark, data):
    valid_reply = _make_reply('"cause_1": {"nom": "A", "probabilite": "60.5 %"}')
    cases = {
        f"```json\n{valid_reply}\n``` " + "long " * 50_000: True,
        valid_reply + valid_reply: False,
        f"{valid_reply},{valid_reply}": False,
        f"{valid_reply}]}}": False,
    }
    cases |= {
        valid_reply.replace('"60.5 %"', "NaN"): False,
        valid_reply.replace('"A"', '"two\nlines"'): False,
        "{" * 5000 + "}": False,
    }
    _write_replies(data, cases)
    rows = diagnosis.parse_diagnosis_replies(spark, data).orderBy("reply_id").collect()
    assert [row.parsed for row in rows] == list(cases.values())
    assert (rows[0].principal_cause, rows[0].percent_1, rows[1].raw_response) == (
        "Atténuation",
        60.5,
        valid_reply + valid_reply,
    )


def test_root_cause_records_and_report(spark, data, output):
    def score(id_, p_optimal):
        probabilities = {
            "optimal": p_optimal,
            "degraded": 0.0,
            "critical": 1 - p_optimal,
        }
        return {
            "score_id": id_,
            "family": "fibre",
            "device_id": f"box {id_}",
            "scored_at": at(),
            "class_probabilities": probabilities,
        }

    write_table(
        data,
        "model_scores",
        [score(0, 0.25), score(1, 0.25), score(2, 0.25), score(3, 0.25), score(4, 1.0)],
    )
    write_table(
        data,
        "fibre_readings",
        [{"reading_id": id_, "device_id": f"box {id_}"} for id_ in range(3)],
    )
    _write_replies(
        data,
        [
            _make_reply('"cause_1": {"nom": "Rupture", "probabilite": "100%"}'),
            "Aucune idée.",
        ],
    )
    diagnosis.fibre_root_cause(spark, data, output)

    by_status = by(records(output, "fibre", "diagnoses"), "status")
    assert by_status["diagnosed"]["diagnostic"]["causes"] == [
        {"rank": 1, "name": "Rupture", "percent": 100}
    ]
    score = {
        "predicted_class": "critical",
        "confidence": 0.75,
        "risk_level": "high",
        "recommended_action": "dispatch_technician",
    }
    assert (by_status["unparsed"]["score"], by_status["unparsed"]["raw_response"]) == (
        score,
        "Aucune idée.",
    )
    assert report(output, "fibre_root_cause") == dict.fromkeys(
        [*by_status, "ignored_as_optimal"], 1
    )


def test_stored_index_maps_slots_to_causes_and_is_searchable(
    spark, awkward_fleet, output
):
    diagnosis.cause_index_build(spark, awkward_fleet, output)
    index = (
        diagnosis.read_cause_index(Workspace.at(spark, output))
        .filter("family = 'fibre'")
        .orderBy("slot")
        .collect()
    )
    catalog = sorted(
        (row["cause_id"], row["cause"])
        for row in awkward.generate_tables()["cause_catalog"]
        if row["family"] == "fibre"
    )
    assert [(row.cause_id, row.cause) for row in index] == catalog
    assert_matches_sql(
        diagnosis.nearest_causes(spark, awkward_fleet, index_dir=output),
        diagnosis_sql.NEAREST_CAUSES,
        awkward_fleet,
    )


def test_ranking_is_unchanged_when_catalog_exceeds_broadcast_threshold(
    spark, awkward_fleet, monkeypatch
):
    monkeypatch.setattr(small_tables, "BROADCAST_BYTES", 1)
    assert_matches_sql(
        diagnosis.rank_causes_by_checks(spark, awkward_fleet),
        diagnosis_sql.RANK_CAUSES_BY_CHECKS,
        awkward_fleet,
    )


def test_prompts_include_device_measurements_and_full_knowledge_base(
    spark, awkward_fleet, output
):
    prompts = by(
        diagnosis.diagnosis_prompts(spark, awkward_fleet, output).filter(
            "family = 'fibre'"
        ),
        "device_id",
    )
    catalog = sorted(
        (
            row
            for row in awkward.generate_tables()["cause_catalog"]
            if row["family"] == "fibre"
        ),
        key=lambda row: row["cause_id"],
    )
    context = "".join(
        f"Cause {number}: {row['cause']}\nIndicateurs: {', '.join(filter(None, row['indicators']))}\n"
        f"Description: {row['description']}\n\n"
        for number, row in enumerate(catalog, start=1)
    )
    expected = (
        connect(awkward_fleet)
        .sql(diagnosis_sql.FIBRE_ROOT_CAUSE)
        .filter("status != 'not_found'")
        .df()
    )
    assert prompts.keys() == set(expected.device_id)
    for device in expected.itertuples():
        row = prompts[device.device_id]
        assert (row.context, row.health_label) == (
            context,
            {"degraded": "Dégradé", "critical": "Critique"}[device.predicted_class],
        )
        assert all(
            part in row.sentence
            for part in (
                device.device_id,
                row.health_label,
                str(device.rx_power_dbm)[:9],
            )
        )
        assert all(
            part in row.prompt
            for part in (
                row.sentence,
                context,
                f"{100 * device.confidence:.1f}%",
                "JSON",
                "100%",
            )
        )
    assert len(records(output, "prompts")) > len(prompts)


def test_diagnoses_use_llm_with_knowledge_base_fallback(
    spark, tiny_fleet, awkward_fleet
):
    for data_dir in (tiny_fleet, awkward_fleet):
        rows = diagnosis.generate_diagnoses(
            spark, data_dir, model=f"{__name__}:scripted_client"
        ).collect()
        labels = {
            row[:2]: row.health_label
            for row in diagnosis.diagnosis_prompts(spark, data_dir).collect()
        }
        top_causes = {
            row[:2]: row
            for row in diagnosis.rank_causes_by_checks(spark, data_dir).collect()
            if row.cause_rank == 1
        }
        assert len(rows) == len(labels)
        for row in rows:
            fallback = (
                ("knowledge_base", top_causes[row[:2]].cause)
                if top_causes[row[:2]].score
                else (None, None)
            )
            expected = (
                ("language_model", "Atténuation")
                if labels[row[:2]] == "Critique"
                else fallback
            )
            assert (row.answered_by, row.principal_cause) == expected


def test_ranking_handles_long_knowledge_base_entries(spark, data, checked_fetches):
    score = {"score_id": 1, "family": "fibre", "device_id": "box", "scored_at": at()}
    score["class_probabilities"] = {"optimal": 0.1, "degraded": 0.2, "critical": 0.7}
    write_table(data, "model_scores", [score])
    write_table(data, "fibre_readings", series("box", "rx_power_dbm", [-30.0]))
    write_table(data, "copper_readings", [])
    write_table(
        data, "cause_catalog", make_long_named_causes("fibre", "rx_power_dbm", -20.0)
    )
    ranked_df = diagnosis.rank_causes_by_checks(spark, data).select(
        "cause_rank", "cause_id", "probability"
    )
    assert sorted(ranked_df.collect()) == [(1, 3, 100), (2, 1, 0), (3, 2, 0)]
