"""Source table builders for tests. All people, contact details and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.models.lookups import STAGES
from loanloom.sources.schemas import SOURCE_SCHEMAS, source_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

STATUS_IDS = {stage: str(status_id) for status_id, stage in enumerate(STAGES, 1)}

CODE_LISTS = [
    *(
        {"code_set": "movement_status", "code": code, "label": f" {stage.upper()}"}
        for stage, code in STATUS_IDS.items()
    ),
    *(
        {
            "code_set": "status_map",
            "code": stage,
            "label": stage,
            "lifecycle_order": int(code),
        }
        for stage, code in STATUS_IDS.items()
    ),
    {"code_set": "movement_status", "code": "9", "label": "On Hold"},
    {"code_set": "movement_status", "code": "10", "label": "repaid "},
    {"code_set": "movement_status", "code": "11", "label": None},
    {"code_set": "loan_type", "code": "T1", "label": "cash", "category": "household"},
    {"code_set": "loan_type", "code": "T2", "label": None, "category": "enterprise"},
    {"code_set": "partner", "code": "P1", "label": "Shop", "category": None},
]


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source's declared schema. Missing columns are filled with nulls."""
    fields = [field.split() for field in SOURCE_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def append_source_file(source_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(source_path(str(source_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except ``code_lookup``, which defaults to ``CODE_LISTS``."""
    for name in SOURCE_SCHEMAS:
        append_source_file(
            source_dir,
            name,
            tables.get(name, CODE_LISTS if name == "code_lookup" else []),
        )
    return str(source_dir)


def make_timestamped_row(timestamp: str | datetime, **columns) -> dict:
    """Build a row with ``created_at`` and ``updated_at`` set to the same timestamp."""
    parsed_timestamp = (
        parse_timestamp(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return {"created_at": parsed_timestamp, "updated_at": parsed_timestamp, **columns}


def make_loan(
    loan_id: str,
    timestamp: str,
    borrower_id: str = "C1",
    nominal_loan: float = 1000.0,
    **columns,
) -> dict:
    return make_timestamped_row(
        timestamp,
        loan_id=loan_id,
        borrower_account_id=borrower_id,
        nominal_loan=nominal_loan,
        **columns,
    )


def make_movement(loan_id: str, stage: str, timestamp: str, **columns) -> dict:
    code = STATUS_IDS.get(stage, stage)
    return make_timestamped_row(
        timestamp,
        id=f"{loan_id}/{stage}/{timestamp}",
        loan_id=loan_id,
        movement_id=code,
        **columns,
    )


def make_installment(
    loan_id: str,
    installment_no: int,
    due_date: str,
    principal: float,
    interest: float = 0.0,
) -> dict:
    amounts = {
        "due_principal": principal,
        "due_interest": interest,
        "due_amount": principal + interest,
    }
    schedule_fields = {
        "loan_id": loan_id,
        "installment_no": installment_no,
        "due_date": date.fromisoformat(due_date),
    }
    return {"id": f"{loan_id}/{installment_no}", **schedule_fields, **amounts}


def make_payment(
    payment_id: str, loan_id: str, timestamp: str, amount: float | None, **columns
) -> dict:
    timestamps = {
        "paid_at": parse_timestamp(timestamp),
        "posted_at": parse_timestamp(timestamp),
    }
    return {
        "id": payment_id,
        "loan_id": loan_id,
        "amount": amount,
        **timestamps,
        **columns,
    }


def make_customer(
    customer_id: str, timestamp: str, entity_type: str = "individual", **columns
) -> dict:
    return make_timestamped_row(
        timestamp, id=customer_id, entity_type=entity_type, **columns
    )


def make_assessment(customer_id: str, timestamp: str, score: int | None) -> dict:
    return {
        "id": f"{customer_id}/{timestamp}",
        "customer_id": customer_id,
        "assessed_at": parse_timestamp(timestamp),
        "credit_score": score,
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small random source tables in which every permitted edge case occurs frequently.

    Values are sampled from short lists, producing many ties, duplicates, nulls, orphan keys, reserved ids, timestamps
    near midnight and amounts at the tolerance boundary. Keys are skewed: one loan and one customer account for about
    a third of the rows.
    """
    rng = random.Random(seed)
    loan_ids = [f"L{i}" for i in range(45)] + ["l0", "Lé"]
    customer_ids = [f"C{i}" for i in range(22)] + ["UNKNOWN", "C1#2"]
    fund_ids = [f"F{i}" for i in range(150)]

    def choose(*values):
        return rng.choice(values)

    def sample_key(keys: list[str]) -> str:
        return keys[0] if rng.random() < 0.3 else choose(*keys, "orphan")

    def sample_timestamp(start: int = 0, end: int = 30) -> datetime:
        day = datetime(2025, 12, 25) + timedelta(
            days=8 * rng.randint(start, end) - choose(0, 0, 1)
        )
        return day + choose(
            *(timedelta(hours=hours) for hours in (0, 0, 7, 17, 17)),
            timedelta(hours=17, microseconds=-1),
        )

    def sample_amount(*typical_values: float) -> float | None:
        edge_values = (
            None,
            0.0,
            -100.0,
            0.5,
            1.0,
            33.333333,
            0.0000005,
            0.0000004,
            float("nan"),
            float("inf"),
            1e25,
        )
        return choose(*typical_values) if rng.random() < 0.8 else choose(*edge_values)

    def sample_audit_timestamps(start: int = 0, end: int = 30) -> dict:
        return {
            "created_at": sample_timestamp(start, end),
            "updated_at": sample_timestamp(22, 25),
        }

    def make_movements(loan_id: str) -> list[dict]:
        initial_steps = (
            [("1", 0, 12), ("2", 8, 14), ("6", 10, 20), ("6", 16, 28)]
            if rng.random() < 0.85
            else []
        )
        final_steps = [
            (
                choose(
                    *STATUS_IDS.values(),
                    "7",
                    "8",
                    "9",
                    "10",
                    "11",
                    "77",
                    "UNKNOWN",
                    None,
                ),
                17,
                30,
            )
            for _ in "ab"
        ]
        steps = [step for step in initial_steps + final_steps if rng.random() < 0.7]
        return [
            {
                "loan_id": loan_id,
                "movement_id": code,
                **sample_audit_timestamps(start, end),
            }
            for code, start, end in steps
        ]

    def make_customer_version(customer_id: str, updated_at: datetime) -> dict:
        defaults = {
            "name": "Ana",
            "email": f"{customer_id}@example.org",
            "is_borrower": True,
            "founded": "2005",
        }
        candidate_overrides = {
            "name": choose(" Ana ", "ana", "", None, 'A "na",\n\\', "\tAna"),
            "email": choose(f" {choose(*customer_ids).upper()}@EXAMPLE.org", "", None),
            "phone_number": choose(
                "", None, "000", f"+{rng.randrange(9)}", "c1@example.org"
            ),
            "province_id": choose("R1", "R2", "unknown", ""),
            "is_borrower": choose(False, None),
            "is_lender": choose(True, False),
            "identity_card_type": choose("passport", "PASSPORT", ""),
            "founded": choose(
                "01/2005",
                "2005-01-01",
                "2005-02-30",
                "0000",
                " 2005",
                "2005\n",
                "0999",
                "13/2005",
                None,
            ),
            "pic_name": choose(" Bo", "Bo", ""),
            "nib_number": choose("007", "7"),
        }
        overrides = {
            column: value
            for column, value in candidate_overrides.items()
            if rng.random() < 0.12
        }
        timestamps = {"created_at": sample_timestamp(0, 6), "updated_at": updated_at}
        return {
            "id": customer_id,
            "entity_type": choose("individual", "company", "company"),
            **defaults,
            **overrides,
            **timestamps,
        }

    def assign_ids(prefix: str, rows: list[dict]) -> list[dict]:
        return [{"id": f"{prefix}{i}", **row} for i, row in enumerate(rows)]

    tables = {
        "loan": [
            {
                "loan_id": loan_id,
                "borrower_account_id": sample_key(customer_ids),
                "loan_type_id": choose("T1", "T1", "T2", "t1", "UNKNOWN", None),
                "tenor": choose(3, 6, None),
                "nominal_request": sample_amount(400.0, 500.0),
                "nominal_loan": sample_amount(300.0, 400.0),
                "grade": choose("A", "a", "B ", "", None),
                "repayment_mode": choose(
                    "installment", "LUMP_SUM", "installment ", "", None
                ),
                "movement_status_id": choose(6, 7, 8, 77, None),
                **sample_audit_timestamps(0, 22),
            }
            for loan_id in loan_ids
            + [sample_key(loan_ids[:-1]).replace("orphan", "L1") for _ in range(30)]
        ],
        "loan_movement": assign_ids(
            "M",
            [
                row
                for loan_id in [*loan_ids, *["L0"] * 12, "x"]
                for row in make_movements(loan_id)
            ],
        ),
        "disbursement": assign_ids(
            "D",
            [
                {
                    "loan_id": sample_key(loan_ids),
                    "bank_id": choose("B1", "B2", None),
                    "status": choose("Sent", None),
                    **sample_audit_timestamps(10, 12),
                }
                for _ in range(70)
            ],
        ),
        "partner_loan": [
            {
                "id": choose("K1", "K2"),
                "loan_id": sample_key(loan_ids),
                "partner_id": choose("P1", "P2", "DIRECT", "UNKNOWN", None),
                "partner_commission_pa": sample_amount(0.02, 0.0365),
                **sample_audit_timestamps(),
            }
            for _ in range(40)
        ],
        "insurance": [
            {
                "id": choose("I1", "I2"),
                "loan_id": sample_key(loan_ids),
                "premium": sample_amount(5.0),
                "status": choose("Lapsed", None),
                **sample_audit_timestamps(),
            }
            for _ in range(40)
        ],
        "fund": [
            {
                "id": fund_id,
                "loan_id": sample_key(loan_ids),
                "lender_account_id": sample_key(customer_ids),
                "nominal": sample_amount(100.0, 101.0, 101.5),
                "fund_ratio": sample_amount(0.5, 0.333333, 0.99, 1.0),
                "status": choose("Running", None),
                **sample_audit_timestamps(8, 14),
            }
            for fund_id in fund_ids
        ],
        "repayment_schedule": assign_ids(
            "S",
            [
                {
                    "loan_id": sample_key(loan_ids),
                    "installment_no": installment_no,
                    "due_date": sample_timestamp(
                        12 + 3 * installment_no, 18 + 3 * installment_no
                    ).date(),
                    "due_principal": sample_amount(70.0, 100.0),
                    "due_interest": sample_amount(30.0, 1.0),
                    "due_amount": sample_amount(100.0, 101.0, 130.0),
                }
                for installment_no in [1, 2, 3, 4, 5] * 55
            ],
        ),
        "repayment": assign_ids(
            "R",
            [
                {
                    "loan_id": sample_key(loan_ids),
                    "transfer_id": choose("X1", "X1", "X2", "x1", None),
                    "paid_at": sample_timestamp(12, 30),
                    "amount": sample_amount(
                        100.0, 100.0, 99.0, 98.99, 30.0, 250.0, -30.0
                    ),
                    "payment_channel": choose("wire", "WIRE", "unknown", "", None),
                    "posted_at": sample_timestamp(0, 30),
                }
                for _ in range(220)
            ],
        ),
        "customer_master": [
            make_customer_version(*version)
            for version in dict.fromkeys(
                (sample_key(customer_ids[:-1]), sample_timestamp()) for _ in range(130)
            )
        ],
        "credit_assessment": assign_ids(
            "A",
            [
                {
                    "customer_id": sample_key(customer_ids),
                    "assessed_at": sample_timestamp(),
                    "credit_score": choose(0, 400, 500, 600, 700, 999, None),
                    "grade": choose("A", "b", "", None),
                }
                for _ in range(110)
            ],
        ),
    }
    delays = [timedelta(hours=hours) for hours in (-1, 0, 1, 72)] + [
        timedelta(hours=72, microseconds=1)
    ]
    committed_at = {row["id"]: row["created_at"] for row in tables["fund"]}
    tables["fund_record"] = assign_ids(
        "G",
        [
            make_timestamped_row(
                committed_at.get(fund_id, sample_timestamp()) + choose(*delays),
                funding_id=fund_id,
                amount=sample_amount(100.0, 50.0),
                is_settled=choose(True, True, False, None),
            )
            for fund_id in (sample_key(fund_ids) for _ in range(200))
        ],
    )
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 9
        rng.shuffle(rows)
    return tables
