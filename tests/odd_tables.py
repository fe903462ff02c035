"""Small test tables of edge-case rows. All names, IDs and malformed values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from claimstar import schema
from tests.support import write_table

PAYERS = [
    (1, "Alder Health", "Private"),
    (2, "Alder Health", "Private"),
    (3, "Alder Health", "Public Assistance"),
    (4, "alder health", "Employer Trust"),
    (5, 'Ørn "North", Mutual', "Public Assistance"),
    (6, "", "Private "),
    (7, "No Claims Plan", "Private"),
]
PROVIDERS = [
    (7_000_000_001, "Central Lab", "Testing", "Bench"),
    (2, "Sam Rowan", "Heart", "Clinics"),
    (3, "Sam Rowan", "Heart", "Theatres"),
    (4, "Sam Rowan", "Skin", "Clinics"),
    (5, "Éa Birch", "Heart", "Clinics"),
    (-6, "Kit Yew", "Skin", ""),
    (7, "Idle", "Skin", "Clinics"),
]
PROCEDURES = [
    ("00100", "Scan, brief", "Scan"),
    ("100", "Scan, brief", "Scan"),
    ("a1", 'Repair "B"', "Operation"),
    ("A1", "Repair", "operation"),
    ("", "Unlisted", "Other"),
    ("ELEVEN-WIDE", "Legacy code", "Other"),
]
REASONS = [
    (0, "R0", "Billing Error", "Shares the id of the not-denied member"),
    (1, "R1", "Billing Error", "Wrong code"),
    (2, "R2", "Approval Missing", "No approval"),
    (3, "r2", "Clinical Basis", "Not needed"),
    (4, "R4", "Filed Late", "Too late"),
    (5, "NONE", "Uncoded", "A source's own idea of no code"),
]

_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "+1",
    "-6",
    "01",
    "3.0",
    "1e0",
    "x",
    "٣",
    "1\t",
    "1\n",
    "99",
    "9223372036854775808",
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2021",
        "2021-03",
        "2021-3-4",
        "2021/03/04",
        "2021-02-30",
        "2021-03-04 x",
        "2021-03-04T",
        "20210304",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2021-03-04\r",
        "2020-02-29",
        "2021-05-10",
    ),
]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "0",
        "-5",
        "0.004",
        "0.005",
        "-0.005",
        "1.005",
        ".5",
        "5.",
        ".",
        "+7",
        "1e3",
        "$5",
        "1,000.00",
        "NaN",
    ),
    *(
        "99999999.99",
        "99999999.995",
        "100000000",
        "1.2.3",
        "5\u00a0",
        "0" * 50 + "12.3" + "4" * 50,
        "9" * 60,
    ),
]
EDGE_CASE_VALUES = {
    "claim_id": [
        None,
        "",
        "  ",
        "c1",
        "C1\t",
        "X" * 15,
        "X" * 16,
        "😀" * 15,
        "e\u0301",
        "é",
    ],
    "patient_id": [None, "", "P" * 16, "😀" * 15, "\uffff", "note " * 80],
    "provider_id": _EDGE_CASE_IDS,
    "payer_id": _EDGE_CASE_IDS,
    "cpt_code": [None, "", "0100", "TWELVE-WIDE!", "ELEVEN-WIDE"],
    "denial_code": [None, "", " ", "NONE", "none", "R9", "R" * 11],
    **dict.fromkeys(["service_date", "submitted_date", "paid_date"], _EDGE_CASE_DATES),
    **dict.fromkeys(
        ["billed_amount", "allowed_amount", "paid_amount"], _EDGE_CASE_AMOUNTS
    ),
    "claim_status": [
        None,
        "",
        "paid",
        "DENIED",
        "pEnDiNg",
        "Paıd",
        "PAİD",
        "Paid\t",
        "Denied\r",
        "Paid\u00a0",
        "Lost",
    ],
}

DIMENSION_FILES = {
    "dim_payer.csv": [
        *(
            "\ufeffpayer_id,payer_name,payer_type",
            "1,Renamed,Private",
            '8,"New, ""quoted""",Private\r',
            "",
            "\r",
            "  ",
        ),
        *(
            "9,Twice,Private",
            "9,Twice,Private",
            "+10,Signed,Private",
            " 11,Padded,Private",
            "12,,Private",
            ",No id,x",
        ),
        *(
            f"13,{'n' * 101},Private",
            f"14,{'😀' * 100},Private",
            "9223372036854775808,Huge,Private",
            '15,"Open,Private',
        ),
    ],
    "dim_provider.csv": [
        "",
        "provider_id,provider_name,specialty,department",
        "20,A,B,C",
        '"21","A","","C"',
        "22,A,B",
    ],
    "dim_cpt.csv": [
        "header",
        "007,Zeros,Scan",
        "7,Plain,Scan",
        f"8,{'d' * 151},Scan",
        '9,In"side,Scan',
        '10,"a"b,c',
    ],
    "dim_denial_reason.csv": [
        *(
            "header",
            "30,NONE,Other,Not the sentinel",
            "1,R30,Other,Id taken",
            "31,R31,Other,Id twice",
        ),
        *(
            "31,R1,Other,Known code",
            "32,R32,Other,Fine",
            "0,R33,Other,Id of the sentinel",
        ),
    ],
    "dim_date.csv": [
        *(
            "header",
            "2023-01-01,1,1,January,1,2023,Sunday,True",
            "2023-01-02,2,1,January,1,2023,Monday,",
        ),
        *(
            "2023-01-07,7,1,January,1,2023,Saturday,true",
            "2023-02-30,30,2,February,1,2023,Monday,False",
        ),
        *(
            "2023-01-03,128,1,January,1,2023,Tuesday,False",
            "2023-01-04,,1,January,1,2023,Wednesday,False",
        ),
    ],
    "notes.csv": ["header", "1,Ignored,Private"],
}


def make_calendar_row(day, weekend_override=None):
    is_weekend = weekend_override or str(day.weekday() >= 5)
    return (
        day,
        day.day,
        day.month,
        f"{day:%B}",
        (day.month + 2) // 3,
        day.year,
        f"{day:%A}",
        is_weekend,
    )


class _TestDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        date_range = [date(2020, 11, 1) + timedelta(days) for days in range(470)]
        # The calendar omits one full month and a few individual days, and ends mid-month.
        self.days = [
            day
            for day in date_range
            if (day.year, day.month) != (2021, 5) and day.toordinal() % 61
        ]

    def sometimes(self, edge_cases, default, probability=0.05):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def claim(self, number):
        service_date = self.pick(self.pick([self.days, self.days[55:62]]))
        submitted_date = service_date + timedelta(self.pick([0, 0, 1, 2, 9, 100]))
        status = self.pick(
            ["Paid", "Paid", "Paid", "Denied", "Denied", "Pending", "Pending", "Voided"]
        )
        billed = Decimal(self.pick(["10.00", "10.00", "25.50", "99.99", "1200.01"]))
        paid = billed if status == "Paid" else Decimal("0.00")
        return {
            "claim_id": f"C{number}",
            "patient_id": self.pick(["P1", "P1", "P2", "p2", "", f"P{number}"]),
            "provider_id": self.pick([PROVIDERS[0], PROVIDERS[0], *PROVIDERS[:-1]])[0],
            "payer_id": self.pick([PAYERS[0], PAYERS[0], *PAYERS[:-1]])[0],
            "cpt_code": self.pick(PROCEDURES[:-1])[0],
            "denial_code": self.pick(REASONS)[1] if status == "Denied" else "NONE",
            "service_date": service_date,
            "submitted_date": submitted_date,
            "paid_date": (
                submitted_date + timedelta(self.pick([-2, 0, 14, 15, 30, 31, 45, 46]))
                if paid
                else None
            ),
            "billed_amount": billed,
            "allowed_amount": paid,
            "paid_amount": paid,
            "claim_status": status,
        }

    def fact_row(self, number):
        claim = self.claim(number)
        anomalies = {
            "provider_id": [99, 2**63 - 1],
            "payer_id": [99, -(2**63)],
            "cpt_code": ["none", "o'clock\\"],
            "denial_code": ["R9", "R1", "NONE"],
            "service_date": [
                date(2021, 5, 10),
                date(2019, 1, 1),
                date(2022, 2, 27),
                date.min,
                date.max,
            ],
            "paid_date": [None, date(2021, 1, 1)],
            "billed_amount": [
                Decimal("0.00"),
                Decimal("-40.00"),
                Decimal("99999999.99"),
            ],
            "paid_amount": [Decimal("-1.00"), Decimal("5000.00")],
            "claim_status": ["paid", "Denied ", ""],
        }
        is_denied = self.sometimes([0, 1, 2], int(claim["claim_status"] == "Denied"))
        claim.update(
            {
                name: self.sometimes(values, claim[name], 0.03)
                for name, values in anomalies.items()
            }
        )
        return (3 * number - 50, *claim.values(), is_denied)

    def raw_row(self, number, corruption_rate=0.05):
        fields = {
            name: None if value is None else str(value)
            for name, value in self.claim(number).items()
        }
        corrupted = [
            self.sometimes(EDGE_CASE_VALUES[name], text, corruption_rate)
            for name, text in fields.items()
        ]
        return tuple(
            text and self.sometimes([f" {text}", f"{text}  "], text)
            for text in corrupted
        )

    def raw_claims(self):
        rows = [
            self.raw_row(self.pick([1400, *[self.random.randrange(1300, 2600)] * 2]))
            for _ in range(1800)
        ]
        return rows + rows[:100] + [(None,) * 13]

    def feed(self):
        records = []
        for record_id in self.random.sample(range(-50, 5000), 1500):
            batch_no, corruption_rate = self.pick(
                [(-1, 0), (2, 0.08), (3, 0), (10, 0.08), (11, 0)]
            )
            hours = self.pick(
                [self.random.randrange(2400), 24 * self.random.randrange(100)]
            )
            timestamp = datetime(
                self.sometimes([1969], 2022, 0.005), 1, 1, tzinfo=UTC
            ) + timedelta(hours=hours)
            claim_number = self.pick([1700, *[self.random.randrange(1400, 1800)] * 2])
            records.append(
                (
                    record_id,
                    batch_no,
                    timestamp,
                    *self.raw_row(claim_number, corruption_rate),
                )
            )
        return records + records[:80]

    def notices(self):
        edge_case_dates = [None, date(2099, 12, 31), date.min, date.max]
        keys = [
            self.pick([-50, *[3 * self.random.randrange(1600) - 50] * 2])
            for _ in range(3000)
        ]
        return [
            (key, self.sometimes(edge_case_dates, self.pick(self.days), 0.1))
            for key in keys
        ] * 2

    def claim_line(self):
        fields = [
            (text or "").replace("\n", "")
            for text in self.raw_row(self.random.randrange(400), 0.03)
        ]
        plain = ",".join(fields)
        quoted = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        corrupted = [
            "",
            "\r",
            " ",
            plain + ",",
            plain[3:].partition(",")[2],
            '"' + plain,
            'a"b' + plain,
            plain + "\r\r",
        ]
        corrupted += [
            quoted[:-1],
            quoted + " ",
            '"a,""b"""' + "," * 12,
            "," * 12,
            '"' + 'x""' * 20_000 + '"' + "," * 12,
        ]
        return self.sometimes(corrupted, self.pick([plain, plain + "\r", quoted]), 0.15)

    def claim_files(self):
        header = ",".join(schema.CLAIM_COLUMNS)
        return {
            "raw_claims_00001.csv": [
                "\ufeff" + header,
                *(self.claim_line() for _ in range(400)),
                header,
            ],
            "raw_claims_00002.csv": [self.claim_line() for _ in range(100)],
            "raw_claims_00003.csv": [header],
        }


def _to_archive_rows(files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_edge_case_tables(seed=7):
    """Return a mapping from each input table to its edge-case rows."""
    generator = _TestDataGenerator(seed)
    return {
        schema.DIM_PAYER: PAYERS,
        schema.DIM_PROVIDER: PROVIDERS,
        schema.DIM_CPT: PROCEDURES,
        schema.DIM_DENIAL_REASON: REASONS,
        schema.DIM_DATE: [
            make_calendar_row(day, generator.sometimes(["true", "True ", "1"], None))
            for day in generator.days
        ],
        schema.FACT_CLAIMS: [generator.fact_row(number) for number in range(1500)],
        schema.RAW_CLAIMS: generator.raw_claims(),
        schema.CLAIM_FEED: generator.feed(),
        schema.CLAIM_CSV_LINES: _to_archive_rows(generator.claim_files()),
        schema.DIM_CSV_LINES: _to_archive_rows(DIMENSION_FILES),
        schema.PROVIDER_ROSTER: [
            *(
                PROVIDERS[0],
                PROVIDERS[0],
                (2, "Sam Rowan", "Heart", "Walk-in"),
                (3, "Sam Rowan ", "Heart", "Theatres"),
            ),
            *(
                (4, None, "Skin", "Clinics"),
                (5, "One", "Heart", "Clinics"),
                (5, "Other", "Heart", "Clinics"),
            ),
            *(
                (30, "New", "Skin", "Clinics"),
                (31, "Twice", "Skin", ""),
                (31, "Twice", "Skin", ""),
            ),
            *(
                (32, "Good", "Skin", "Clinics"),
                (32, None, "Skin", "Clinics"),
                (None, "No id", "Skin", "Clinics"),
            ),
            *(
                (33, "n" * 101, "Skin", "Clinics"),
                (34, "😀" * 100, "s" * 50, "d" * 50),
                (35, "New", "s" * 51, "d"),
            ),
            (None, None, None, None),
        ],
        schema.CLAIM_DECISIONS: generator.notices(),
        schema.CLAIM_RESENDS: [
            (record_id + 10_000, *rest) for record_id, *rest in generator.feed()
        ],
    }


def write_tables(folder, tables):
    """Write each table to the folder as Parquet and return the folder's path."""
    for table, rows in tables.items():
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)
