"""Generate a small fleet dataset full of edge cases. All data, including the malformed text, is synthetic.

Every table has a hot key with a third of the rows, a heavily duplicated row, tied timestamps, and frequent null or
edge-case values wherever they can occur.
"""

import json
import random
from datetime import timedelta

from linepulse.families import COPPER, FIBRE
from tests.building import at

NAN, INF = float("nan"), float("inf")
EDGE_CASE_IDS = [
    "",
    " padded ",
    'quoted "id", really',
    "two\r\nlines",
    "no-prefix",
    "é_accent",
]
DEVICES = [f"ZORVEK_{number}" for number in range(24)] + EDGE_CASE_IDS
CITIES = ["Avel", "Avel", "Avel", "avel ", "Brô, Nord", "", "UNKNOWN", "ALL", None]
VENDORS = ["ZORVEK", "ZORVEK", "QUILMA", "quilma", None]
LABELS = [0, 0, 1, 1, 2, 2, -1, 9, None]
CAUSES = [
    "NORMAL",
    " normal ",
    "OPTICAL_AGING",
    "power_issue; ENVIRONMENTAL",
    "Line degradation",
    "HIGH INTERFERENCE / NOISE",
    "Crosstalk / Saturation",
    "Configuration / Ports overload",
    "",
    None,
]
CAUSE_NAMES = [
    "Atténuation forte",
    "Saturation de zone (crosstalk)",
    "Dégradation",
    "Noise",
    "Rupture",
]
FAMILIES = ["fibre", "fibre", "fibre", "copper", "copper", "satellite"]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    scores = _generate_scores(rng)
    return {
        "fibre_readings": _duplicate_and_shuffle(
            rng, _readings(rng, _generate_fibre_measurements)
        ),
        "copper_readings": _duplicate_and_shuffle(
            rng, _readings(rng, _generate_copper_measurements)
        ),
        "csv_uploads": _generate_uploads(rng),
        "gateway_counters": _duplicate_and_shuffle(rng, _generate_counters(rng)),
        "model_scores": _duplicate_and_shuffle(rng, scores),
        "diagnosis_replies": _duplicate_and_shuffle(
            rng, _generate_replies(rng, scores)
        ),
        "score_requests": _duplicate_and_shuffle(rng, _generate_requests(rng)),
        "model_runs": _generate_runs(rng),
        "watcher_polls": _duplicate_and_shuffle(rng, _generate_polls(rng)),
        "symptom_vectors": _generate_vectors(rng),
        "cause_catalog": _generate_catalog(rng),
    }


def _maybe_edge_case(dice, value, *edge_cases):
    return dice.choice(edge_cases or [None]) if dice.random() < 0.1 else value


def _skewed_choice(dice, hot_value, other_values):
    return hot_value if dice.random() < 1 / 3 else dice.choice(other_values)


def _ids(dice, count):
    return dice.sample(range(-count, 5 * count), count)


def _duplicate_and_shuffle(dice, rows):
    rows = rows + dice.sample(rows, len(rows) // 50) + [rows[-1]] * 60
    return dice.sample(rows, len(rows))


def _generate_measurement(dice, low, high):
    return _maybe_edge_case(
        dice, round(dice.uniform(low, high), 2), None, NAN, INF, -INF, 0.0
    )


def _generate_fibre_measurements(dice):
    ranges = [(40, 70), (-31, -18), (9000, 16000), (3.0, 3.5)]
    return {
        name: _generate_measurement(dice, *bounds)
        for name, bounds in zip(FIBRE.features, ranges, strict=True)
    }


def _generate_copper_measurements(dice):
    return {
        "downstream_curr_rate_kbps": _maybe_edge_case(
            dice, dice.randrange(12000), None, 0
        ),
        "downstream_max_rate_kbps": _maybe_edge_case(
            dice, dice.randrange(8000, 20000), None, 0, -5
        ),
        "snr_margin_down_db": dice.choice(
            [_generate_measurement(dice, 2, 35), float(dice.randrange(3, 16))]
        ),
        "attenuation_down_db": dice.choice(
            [_generate_measurement(dice, 10, 90), 45.0, 55.0, 20.0]
        ),
        "crc_errors_total": _maybe_edge_case(
            dice, dice.choice([dice.randrange(4000), 1000, 172]), None, -1
        ),
    }


def _readings(dice, generate_measurements):
    device_ids = [
        device
        for device in DEVICES
        for _ in range(dice.choice([10, 10, 10, 10, 1, 9, 11, 25]))
    ]
    device_ids += [None] * 10 + ["ZORVEK_default"] * (len(device_ids) // 2)
    # Timestamps span 29 March to cover both the start of European DST and a week boundary.
    return [
        {
            "reading_id": reading_id,
            "device_id": device,
            "measured_at": _maybe_edge_case(
                dice,
                at(days=26, minutes=50 * dice.randrange(100)),
                None,
                at(microseconds=1),
            ),
            "health_score": dice.choice(LABELS),
            "root_cause": dice.choice(CAUSES),
            "vendor": dice.choice(VENDORS),
            "city": dice.choice(CITIES),
            **generate_measurements(dice),
        }
        for reading_id, device in zip(
            _ids(dice, len(device_ids)), device_ids, strict=True
        )
    ]


def _generate_csv_text(dice, feed):
    columns = [
        "device_id",
        "timestamp",
        *(COPPER if feed == "copper" else FIBRE).features,
        "health_score",
        "city",
        "extra",
    ]
    if feed == "copper" and dice.random() < 0.4:
        columns = [
            "DeviceID",
            "Timestamp",
            "SNRMargin",
            "CRCErrors",
            "Health_Score",
            "Root_Cause",
        ]
    columns = dice.sample(columns, len(columns) - dice.randrange(2))
    times = ["2026-03-29 02:30:00"] * 4 + [
        "2026-03-02 10:00:00.25",
        '"2026-03-03 00:00:00"',
        "",
        "2026-02-30 10:00:00",
    ]
    times += ["2026-03-02", "2026-03-02 24:00:00", " 2026-03-02 10:00:00"]
    values = [
        "1",
        "2.0",
        "0",
        "-21.5",
        " 1.5 ",
        "1.2E1",
        "+.5",
        "7.",
        '"3"',
        "",
        '""',
        " ",
        "1.5d",
        '"12,5"',
        "nan",
        "1e999",
    ]
    values += ['"say ""hi"""', "é"]

    def generate_line():
        fields = ",".join(
            dice.choice(times if name.lower() == "timestamp" else values)
            for name in columns
        )
        return _maybe_edge_case(
            dice,
            fields,
            "",
            fields + ",",
            fields + '"',
            '"open,' + fields,
            ",".join(columns),
            "1",
        )

    header = dice.choice(["", "\ufeff"]) + ",".join(
        _maybe_edge_case(dice, name, f'"{name}"') for name in columns
    )
    return dice.choice(["\n", "\r\n"]).join(
        [
            header,
            *(generate_line() for _ in range(dice.randrange(25))),
            *dice.choice([[], [""]]),
        ]
    )


def _generate_uploads(dice):
    feeds = [dice.choice(["ZORVEK", "QUILMA", "copper"]) for _ in range(70)]
    return [
        {
            "upload_id": upload_id,
            "object_key": f"raw/{_skewed_choice(dice, 0, range(40))}.csv",
            "feed": feed,
            "modified_at": at(days=dice.randrange(3)),
            "csv_text": _maybe_edge_case(
                dice,
                _generate_csv_text(dice, feed),
                None,
                "",
                "\n1,2",
                '"device_id,timestamp\nx,',
            ),
        }
        for upload_id, feed in zip(_ids(dice, len(feeds)), feeds, strict=True)
    ]


def _generate_counters(dice):
    return [
        {
            "sample_id": sample_id,
            "device_id": _maybe_edge_case(
                dice, _skewed_choice(dice, "ZORVEK_default", DEVICES)
            ),
            "measured_at": _maybe_edge_case(
                dice, at(days=25, hours=2 * dice.randrange(50))
            ),
            "product_class": _maybe_edge_case(dice, "Z-1", None, "Q-9"),
            "software_version": _maybe_edge_case(dice, "4.2", None, "1.0"),
            "uptime_s": _maybe_edge_case(dice, dice.choice([5000] * 8 + [0, 90])),
            "rx_power_dbm": _generate_measurement(dice, -25, -18),
            "wifi_channel": _maybe_edge_case(dice, dice.choice([1, 6, 6, 6, 6, 11])),
            "wifi_associations": _maybe_edge_case(dice, dice.randrange(4)),
            "wifi_errors": _maybe_edge_case(dice, dice.choice([0, 0, 6, 12]), None, -1),
            **{
                f"{counter}_{direction}": _maybe_edge_case(
                    dice, dice.randrange(10**6), None, 0, -1
                )
                for counter in ("bytes", "errors")
                for direction in ("received", "sent")
            },
        }
        for sample_id in _ids(dice, 900)
    ]


def _generate_probabilities(dice):
    first, second = sorted(dice.randrange(998) / 997 for _ in range(2))
    boundary_cases = [
        (0.5, 0.5, 0.0),
        (0.0, 0.5, 0.5),
        (0.1, 0.1, 0.8),
        (0.0, 0.3, 0.7),
        (0.0, 0.1996, 0.8004),
        (0.0, 0.0, 1.0),
    ]
    values = dice.choice(
        [(first, second - first, 1 - second), dice.choice(boundary_cases)]
    )
    values = _maybe_edge_case(
        dice,
        values,
        (NAN, 0.5, 0.5),
        (0.2, None, 0.8),
        (-0.1, 0.1, 1.0),
        (0.0, 0.0, 1.5),
    )
    return _maybe_edge_case(
        dice, dict(zip(["optimal", "degraded", "critical"], values, strict=True))
    )


def _generate_scores(dice):
    return [
        {
            "score_id": score_id,
            "family": dice.choice(FAMILIES),
            "model_version": dice.choice(
                ["v1"] * 8 + ["v10"] * 8 + ["v2"] * 8 + ["rare/é"]
            ),
            "device_id": _skewed_choice(
                dice, "ZORVEK_default", [*DEVICES, "unread_1", "unread_2"]
            ),
            "scored_at": at(days=27, minutes=30 * dice.randrange(8)),
            "data_split": dice.choice(["train", "train", "test", "test", "Test", None]),
            "health_score": dice.choice(LABELS),
            "class_probabilities": _generate_probabilities(dice),
            "vendor": dice.choice(VENDORS),
            "city": dice.choice(CITIES),
        }
        for score_id in _ids(dice, 400)
    ]


def _generate_reply_text(dice):
    probs = dice.choice(
        [
            ["60%", "30 %", "10"],
            [50, 25.5, 24.5],
            ["about 40%", None, True, "5%"],
            ["100%"],
            [],
        ]
    )
    causes = [
        (
            f"cause_{rank}",
            _maybe_edge_case(
                dice,
                {
                    "nom": _maybe_edge_case(dice, dice.choice(CAUSE_NAMES), 3, None),
                    "probabilite": prob,
                },
                {},
                "x",
            ),
        )
        for rank, prob in enumerate(probs, start=1)
    ]
    diagnostic = {
        "cause_principale": _maybe_edge_case(
            dice,
            dice.choice([str, str.upper, "Cause 2: {}".format])(
                dice.choice(CAUSE_NAMES)
            ),
            7,
            None,
            "",
        ),
        "probabilites": _maybe_edge_case(
            dice, dict(dice.sample(causes, len(causes))), [], "none", None
        ),
        "explication": _maybe_edge_case(dice, 'Un "pic" {net} 📦', 12, None),
    }
    text = json.dumps({"diagnostic": diagnostic}, ensure_ascii=dice.random() < 0.5)
    malformed = [
        None,
        "",
        "} no {",
        text[:-9],
        text + text,
        text[:-1] + ",}",
        text.replace('"', "'"),
        '{"diagnostic": "x"}',
    ]
    return dice.choice(
        [text, text, f"Voici :\n{text}\nBonne journée", dice.choice(malformed)]
    )


def _generate_replies(dice, scores):
    sampled_scores = [_skewed_choice(dice, scores[0], scores) for _ in range(600)]
    return [
        {
            "reply_id": reply_id,
            **{name: score[name] for name in ("score_id", "family", "device_id")},
            "received_at": score["scored_at"]
            + timedelta(seconds=dice.choice([-1, 0, 0.25, 90, 90, 3600, 3600.000001])),
            "raw_response": _generate_reply_text(dice),
        }
        for reply_id, score in zip(
            _ids(dice, len(sampled_scores)), sampled_scores, strict=True
        )
    ]


def _generate_requests(dice):
    def generate_instance():
        names = [
            name
            for name in (*FIBRE.features, *COPPER.features, "note")
            if dice.random() > 0.03
        ]
        edge_cases = [" 1.5 ", "1e3", "-2", "1.5d", "", None, True, [1], "nan"]
        return {
            name: _maybe_edge_case(dice, round(dice.uniform(-30, 60), 1), *edge_cases)
            for name in dice.sample(names, len(names))
        }

    def generate_payload():
        text = json.dumps(
            {"instances": [generate_instance() for _ in range(dice.randrange(4))]}
        )
        malformed = [
            None,
            "",
            text[:-1],
            text + "]",
            f"[{text}]",
            '{"instances": {}}',
            '{"instances": [null]}',
            '{"instances": [[1]]}',
        ]
        return dice.choice([text] * 4 + [dice.choice(malformed)])

    return [
        {
            "request_id": request_id,
            "family": dice.choice(FAMILIES),
            "received_at": at(),
            "payload": generate_payload(),
        }
        for request_id in _ids(dice, 150)
    ]


def _generate_runs(dice):
    def generate_score():
        return _maybe_edge_case(dice, dice.randrange(150, 170) / 200, None, NAN)

    def generate_metrics():
        vendor_metrics = [
            _maybe_edge_case(
                dice,
                {
                    "vendor": dice.choice(VENDORS),
                    "accuracy": generate_score(),
                    "f1_macro": generate_score(),
                },
            )
            for _ in range(3)
        ]
        scores = {
            name: generate_score()
            for name in ("accuracy", "f1_macro", "train_test_gap", "degraded_recall")
        }
        return scores | {
            "trigger_retraining": _maybe_edge_case(dice, False, True, None),
            "per_vendor": _maybe_edge_case(dice, vendor_metrics, None, []),
        }

    return [
        {
            "run_id": run_id,
            "site_id": _skewed_choice(dice, 0, range(25)),
            "family": dice.choice(FAMILIES),
            "finished_at": at(days=26, minutes=30 * dice.randrange(80)),
            "metrics": _maybe_edge_case(dice, generate_metrics()),
        }
        for run_id in _ids(dice, 500)
    ]


def _generate_polls(dice):
    minutes = [5 * dice.randrange(480) for _ in range(900)]
    return [
        {
            "poll_id": poll_id,
            "site_id": _skewed_choice(dice, 0, range(20, 30)),
            "polled_at": at(days=26, minutes=minute),
            "fibre_modified_at": _maybe_edge_case(
                dice, at(hours=minute // 700), None, at(days=-1)
            ),
            "copper_modified_at": _maybe_edge_case(dice, at(hours=minute // 1000)),
            "launcher_up": _maybe_edge_case(dice, True, False, None),
        }
        for poll_id, minute in zip(_ids(dice, len(minutes)), minutes, strict=True)
    ]


def _generate_embedding(dice):
    values = [dice.randrange(-4, 5) / 4 for _ in range(32)]
    return _maybe_edge_case(
        dice,
        values,
        None,
        [],
        values[1:],
        [None, *values[1:]],
        [NAN, *values[1:]],
        [-INF, *values[1:]],
    )


def _generate_vectors(dice):
    return [
        {
            "vector_id": vector_id,
            "family": dice.choice(FAMILIES),
            "device_id": dice.choice(DEVICES),
            "embedding": _skewed_choice(dice, [0.5] * 32, [_generate_embedding(dice)]),
        }
        for vector_id in _ids(dice, 200)
    ]


def _generate_catalog(dice):
    checks = [
        {"feature": "rx_power_dbm", "above": None, "below": -24.0},
        {"feature": "temperature_c", "above": 50.0, "below": 65.0},
        {"feature": "attenuation_down_db", "above": 45.0, "below": None},
        {"feature": "snr_margin_down_db", "above": None, "below": 10.0},
        {"feature": "crc_errors_total", "above": None, "below": None},
        {"feature": "humidity", "above": 0.0, "below": None},
        None,
    ]
    causes = [(family, name) for family in ("fibre", "copper") for name in CAUSE_NAMES]
    return [
        {
            "cause_id": cause_id,
            "family": family,
            "cause": name,
            "indicators": dice.choice([["à 50 %", None, " net "], [], ["seul"]]),
            "description": f"Décrit : {name}",
            "root_cause": dice.choice(CAUSES),
            "checks": dice.choice(
                [
                    dice.sample(checks, 3),
                    dice.sample(checks, 2),
                    dice.sample(checks, 4),
                    [],
                    None,
                ]
            ),
            "embedding": _skewed_choice(
                dice,
                [0.25] * 32,
                [_generate_embedding(dice), _generate_embedding(dice), None],
            ),
        }
        for cause_id, (family, name) in zip(
            _ids(dice, len(causes)), causes, strict=True
        )
    ]
