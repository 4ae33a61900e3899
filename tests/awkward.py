"""Synthetic input tables with deliberately dirty data for tests.

Values are sampled from small pools, so nulls, ties, duplicates and boundary cases are common. Keys are skewed: one
issuer, one plan and one provider each account for about a third of their table.
"""

import math
import random
from datetime import datetime, timedelta

from claimlens.fields import ISSUER_MEASURES, MEASURES, REASONS
from claimlens.parameters import ASSUMPTIONS
from claimlens.sources.defaults import COLUMN_MAP, HEADER_ALIASES

EDGE_CASE_CELLS = (
    *(
        None,
        "",
        " ",
        "*",
        "\t**",
        "***",
        "****",
        "n/A",
        "Na",
        "nan",
        "NaN",
        "NAN",
        "None",
        "none",
        "$*",
        "-N/A",
    ),
    *("1,250", "1250", " $1,2,50 ", '"7"', "12%", "\xa012\N{EM SPACE}"),
    *("1e2", "+5", ".5", "5.", "0", "-0", "-3", "007"),
    *(
        "1d",
        "2f",
        "inf",
        "Infinity",
        "0x10",
        "1e999",
        "1 2",
        "١٢",
        "1e",
        ".",
        "<11",
        "12\x01",
    ),
)
_STATES = ("AA", "AA", " aa", "bb\t", "\xa0Cc", "É", "Z", "", " ", None)
_NAMES = ("Acme", "Acme", " Acme\t", "ACME", 'Beta "B", Inc.\r\nEast', None)
_METAL_LEVELS = ("Gold", "gold ", "SILVER-PLUS", "o'neil  2x", "élan", "nan", "", None)
_URLS = (
    None,
    "N/A",
    "HTTPS://WWW.A.example/x",
    " a.example:80 ",
    "http://b.example?q",
    "www.c.example#t",
    "www.d",
)
_TEXTS = (
    None,
    "",
    " padded\t",
    "a,b",
    'say "no"',
    '"',
    "back\\",
    '\\"',
    "cr\rlf\n",
    "two\r\nlines",
    "#é",
    "n/a",
    "\r",
)
_GENERATION_BY_YEAR = {
    2022: "GEN1",
    2023: "GEN1",
    2024: "GEN2",
    2026: "GEN3",
    2027: "GEN3",
}


def generate_tables(seed: int) -> dict[str, list]:
    """Generate rows for every non-static input table except the workbooks."""
    rng = random.Random(seed)
    return {
        "plan_filings": [
            _random_filing(rng, line_id)
            for line_id in rng.sample(range(-200, 100_000), 400)
        ],
        "sheet_rows": [
            row for file_id in range(30) for row in _random_sheet(rng, file_id)
        ],
        "inpatient_payments": [_random_facility(rng) for _ in range(60)],
        "outpatient_payments": [_random_facility(rng) for _ in range(60)]
        + [(1, "", "AA", "never", "", 3.0, 1.0, None)],
        "physician_payments": [_random_clinician(rng) for _ in range(60)],
        "payment_csv_lines": [
            line for file_id in range(18) for line in _random_csv_file(rng, file_id)
        ],
        "provider_profiles": [
            (
                n,
                "",
                rng.choice(_STATES),
                1,
                rng.choice((None, 0, -5, 1, 50_000, 184_000)),
            )
            for n in range(15)
        ],
        "provider_scenarios": [
            row
            for n in range(60)
            for row in [_random_scenario(rng, n)] * rng.choice((1, 1, 3))
        ],
        "prior_findings": [_random_finding(rng) for _ in range(80)] * 2,
        "remittance_lines": [
            row
            for n in range(2500)
            for row in [_random_decision(rng, n)] * rng.choice((1, 1, 1, 2))
        ],
        "adjustment_codes": list(zip(("10", "9", "A1", "a1", "B"), REASONS[-5:])),
    }


def _random_measures(rng: random.Random) -> dict:
    cells = {}
    for measure in MEASURES:
        if "received" in measure:
            typical_values = (
                ("10,000", "50000", "80000", "99")
                if measure in ISSUER_MEASURES
                else ("99", "100", "200", "1000")
            )
        else:
            typical_values = (
                ("9", "10", "40")
                if "overturned" in measure
                else ("0", "10", "50", "100", "150")
            )
        cells[measure] = rng.choice(
            EDGE_CASE_CELLS if rng.random() < 0.25 else typical_values
        )
    if rng.random() < 0.5:
        first_reason, second_reason = rng.sample(REASONS, 2)
        cells |= dict.fromkeys(REASONS, rng.choice(("0", "**", None)))
        cells |= {
            first_reason: "50",
            second_reason: rng.choice(("50", "52", "53")),
            "plan_claims_denied_total": "100",
        }
    return cells


def _random_filing(rng: random.Random, line_id: int) -> dict:
    plan_year = rng.choice(list(_GENERATION_BY_YEAR))
    return {
        "line_id": line_id,
        "source_file": f"{rng.randrange(5)}.xlsx",
        "plan_year": plan_year,
        "received_at": datetime(plan_year + rng.randrange(2), 1, 1)
        + timedelta(microseconds=rng.choice((-1, 0, 1))),
        "issuer_id": (
            7 if rng.random() < 0.33 else rng.choice((None, -1, 0, *range(10, 45)))
        ),
        "plan_id": (
            "P"
            if rng.random() < 0.33
            else rng.choice((None, "", " ", "p", "P ", *map(str, range(40))))
        ),
        "state": rng.choice(_STATES),
        "issuer_name": rng.choice(_NAMES),
        "plan_type": rng.choice(("hmo", "HMO ", "PPO", "nan", "", None)),
        "metal_level": rng.choice(_METAL_LEVELS),
        "product_type": rng.choice(("QHP", " sadp", None)),
        "url_claims_policy": rng.choice(_URLS) if rng.random() < 0.1 else None,
        **_random_measures(rng),
    }


def _random_sheet(rng: random.Random, file_id: int) -> list[tuple]:
    plan_year = rng.choice(list(_GENERATION_BY_YEAR))
    generation = _GENERATION_BY_YEAR[plan_year]
    field_by_header = {
        header: field
        for gen, header, field in COLUMN_MAP + HEADER_ALIASES
        if gen == generation
    }
    headers = [header for header in field_by_header if rng.random() < 0.95]
    headers += [None, "", "Plan_ID", "Notes", "Notes", 'Odd"', "Exchange_Type"]
    rng.shuffle(headers)
    rows = [
        rng.choice(([], ["State of the filing"], [None, "state"]))
        for _ in range(rng.choice((0, 1, 2, 5, 6)))
    ]
    rows.append(
        [header and rng.choice(("", " ", "\xa0")) + header for header in headers]
    )
    for _ in range(rng.choice((0, 3, 12))):
        ids = {
            "issuer_id": rng.choice(("4", "4.0", "pending", " ", "", None)),
            "plan_id": rng.choice((*"ABCD", "")),
        }
        values = {
            "state": rng.choice((*_STATES, "State")),
            **ids,
            **_random_measures(rng),
        }
        rows.append(
            [values.get(field_by_header.get(header), "x") for header in headers][
                : rng.choice((None, None, None, 30, 0))
            ]
        )
    return [
        (file_id, plan_year, row_num, cells)
        for row_num, cells in enumerate(rows, start=1)
        if rng.random() < 0.95
    ]


def _random_facility(rng: random.Random) -> tuple:
    volume = rng.choice((None, math.nan, 0.0, 1.0, 11.0, 11.0, 250.5))
    price = rng.choice((None, math.inf, 0.0, 99.99, 1200.0, 1200.0, 15_000.0))
    return (
        rng.randrange(8),
        "",
        rng.choice(_STATES),
        rng.choice((None, "", "01", "1", "A")),
        "",
        volume,
        1.0,
        price,
    )


def _random_clinician(rng: random.Random) -> tuple:
    clinician_id, _, state, specialty, _, services, patients, amount = _random_facility(
        rng
    )
    return clinician_id, specialty, state, patients, services, amount


def _random_csv_file(rng: random.Random, file_id: int) -> list[tuple]:
    setting, *setting_headers = rng.choice(
        (
            ("inpatient", "Tot_Dschrgs", '"AVG_TOT_PYMT_AMT"'),
            ("outpatient_procedural", "capc_srvcs", "Avg_Mdcr_Alowd_Amt", '"APC_Cd"'),
            ("professional", "Tot_Srvcs", "Tot_Mdcr_Alowd_Amt", "tot_srvcs"),
        )
    )
    headers = [
        header for header in (*setting_headers, '"Name, long"') if rng.random() < 0.93
    ]
    rng.shuffle(headers)
    values = ("1", "2.5", '" 3e1 "', "-4", "7", "8")
    values += ("", '""', "NA", "NaN", "12f", "1e999", '"$1,200.00"', '"a ""b"", c"')
    data_lines = [
        ",".join(rng.choices(values, k=len(headers) + rng.choice((0, 0, 0, 0, 1, -1))))
        for _ in range(12)
    ]
    lines = [
        rng.choice(("", "\N{ZERO WIDTH NO-BREAK SPACE}")) + ",".join(headers),
        *data_lines,
        "",
        " ",
    ]
    return [
        (file_id, setting, line_num, line)
        for line_num, line in enumerate(lines, start=1)
        if file_id or line_num > 1
    ]


def _random_scenario(rng: random.Random, scenario_id: int) -> dict:
    overrides = {
        a.name: rng.choice(
            (a.low, a.high, (a.low + a.high) / 2, math.nan, -math.inf, a.high * 1.001)
        )
        for a in ASSUMPTIONS
        if rng.random() < 0.3
    }
    return {
        "scenario_id": scenario_id,
        "provider_id": 3 if rng.random() < 0.33 else rng.choice((None, 99, *range(15))),
        "submitted_at": datetime(2026, 1, 1),
        "annual_claims": rng.choice((None, None, None, 9_999, 10_000, 5_000_000)),
        **overrides,
    }


def _random_finding(rng: random.Random) -> tuple:
    return (
        rng.choice(("DQ-001", "DQ-002", "DQ-010", "dq-010", "DQ-010 ", "É", "")),
        rng.choice(("Critical", "High", "Medium", "Low", "Low ", "high", None)),
        rng.choice(("2024", "all", "n/a", None)),
        rng.choice(("den_other", " x ", "", None)),
        rng.choice(_TEXTS),
        rng.choice(_TEXTS),
        rng.choice((None, 0, 12)),
    )


def _random_decision(rng: random.Random, remit_id: int) -> tuple:
    amounts = (None, math.nan, math.inf, -5.0, 0.0, 20.0, 20.0, 75.5)
    codes = (None, "10", "9", " 9\t", "A1", "a1", "b", "")
    adjustments = [
        {"code": rng.choice(codes), "amount": rng.choice(amounts)}
        for _ in range(rng.randrange(5))
    ]
    return (
        remit_id,
        7 if rng.random() < 0.33 else rng.choice((None, *range(330))),
        datetime(2024, 1, 31, 23, 30) + timedelta(hours=rng.randrange(6)),
        rng.choice(
            (*["denial", "resubmission"] * 4, "appeal", "appeal", "Denial", None)
        ),
        3 if rng.random() < 0.7 else rng.choice((None, 99, 1, 2)),
        rng.choice((None, 1, 2)),
        rng.choice((2022, 2023, 2024)),
        rng.choice((None, *REASONS)),
        rng.choice(amounts),
        rng.choice(amounts),
        rng.choice((adjustments, adjustments, [None, *adjustments], None)),
    )
