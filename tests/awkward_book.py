"""Generate a small random loan book with a high rate of edge cases.

All content, including the deliberately corrupted text, is synthetic test data. Values are drawn from
short lists of boundary values, so nulls, ties, duplicates and orphan rows are common. The data is
also skewed: loan 1 and its account hold about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from loanhouse.sources.book import source_schema

NAN, INFINITY = float("nan"), float("inf")
LOAN_COUNT = 90
# Loans from this ID onward are in review. Only they and their accounts may have sheet-blocking errors.
FIRST_REVIEW_LOAN_ID = 76

ACCOUNTS = [f"{n:03d}" for n in range(1, 50)] + [
    "",
    " 001",
    "None",
    "ñ",
    "Z",
    "😀",
    "￮",
]
ACCOUNTS_IN_REVIEW = [f"R{n}" for n in range(6)]
BOUNDARY_DATES = [
    date(2024, 12, day) for day in (1, 2, 20, 21, 22, 24, 25, 29, 30, 31)
] + [
    date(2022, 12, 31),
    date(2024, 2, 29),
    date(2024, 5, 1),
    date(2024, 10, 3),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
BOUNDARY_TIMES = [
    time(0),
    time(0, 29, 59, 999999),
    time(0, 30),
    time(1),
    time(9),
    time(23, 59, 59, 999999),
]
NOTE_DATES = [date(2024, m, d) for m, d in [(7, 31), (9, 30), (10, 31), (11, 30)]] + [
    date(2024, 12, day) for day in (25, 28, 30, 31)
]


def write_edge_case_book(output_dir: Path, seed: int = 0) -> None:
    write_book(output_dir, _BookGenerator(seed).tables())


def write_book(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    for name, rows in tables.items():
        table = pyarrow.Table.from_pylist(rows, to_arrow_schema(source_schema(name)))
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")


class _BookGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        def generate_with_ids(make_row, count: int) -> list[dict]:
            return [{"id": n, **make_row(n)} for n in range(1, count + 1)]

        def generate_with_duplicates(make_row, count: int) -> list[dict]:
            rows = [make_row() for _ in range(count)]
            return rows + self.choices(rows, k=count // 5)

        loans = generate_with_ids(self.loan, LOAN_COUNT)
        instalments = generate_with_ids(self.instalment, 900)
        return {
            "sosolicitudes": generate_with_ids(self.application, LOAN_COUNT),
            "crcreditos": loans,
            "crdisposiciones": generate_with_ids(self.drawdown, 300),
            "crcronograma": instalments,
            "crcronograma_det": generate_with_ids(self.charge, 3000),
            "crdatos": [{"id": n, **row} for n, row in enumerate(self.attributes())],
            "ncbitacora": generate_with_ids(self.log_entry, 900),
            "saldos": generate_with_duplicates(self.balance, 900),
            "empleado": generate_with_duplicates(self.employee, 70),
            "ifhistorico_ingresos_contencion": generate_with_duplicates(
                self.factor, 2500
            ),
            "landing_lines": self.landed("crcreditos", loans[10:] + [{"id": 999}], 0.03)
            + self.landed("crcronograma", instalments[:25], 0.03)
            + self.landed(
                "sosolicitudes", [self.loose_application() for _ in range(60)], 0.1
            ),
            "pagares_desglose": generate_with_ids(self.itemised, 300),
            "pagos_desglose": generate_with_ids(self.itemised, 300),
            "catalogos": self.catalogs(),
        }

    def pick(self, *values, null: float = 0.06):
        return None if self.random() < null else self.choice(values)

    def key(self, count: int, hot: float = 0.33) -> int | None:
        return 1 if self.random() < hot else self.pick(self.randint(1, count + 2))

    def day(self) -> date | None:
        random_date = date(2023, 6, 1) + timedelta(self.randrange(700))
        return self.pick(random_date, random_date, self.choice(BOUNDARY_DATES))

    def instant(self, day: date | None = None) -> datetime | None:
        day = day or self.day()
        return day and datetime.combine(day, self.choice(BOUNDARY_TIMES), UTC)

    def money(self) -> Decimal | None:
        amounts = [
            "0",
            "100",
            "100",
            "-25.50",
            "0.01",
            f"{self.randrange(10**6) / 100:.2f}",
        ]
        return self.pick(*map(Decimal, amounts))

    def account(self, hot: float = 0.33) -> str | None:
        return ACCOUNTS[0] if self.random() < hot else self.pick(*ACCOUNTS)

    def stamps(self) -> dict:
        return {"fecha_creacion": self.instant(), "fecha_modificacion": self.instant()}

    def application(self, _: int) -> dict:
        return {
            "sucursal_id": self.pick(1, 2, 3, 7, 99),
            "persona_id": self.key(60, hot=0.2),
            "producto_id": self.pick(1, 1, 2, 3, 3, 8),
            "aval_id": self.pick(None, self.key(70)),
            "monto_solicitado": self.pick(self.money(), Decimal("9999999999999999.99")),
            "ingreso_mensual": self.pick(
                0.0, -0.0, 9000.5, 1e-310, 12e3, NAN, INFINITY, -INFINITY
            ),
            "tiene_garantia": self.pick(True, False),
            "fecha_nacimiento": self.pick(
                date(1, 1, 1), date(1582, 10, 10), date(1980, 5, 5)
            ),
            "folio": self.pick("", "None", " padded ", "é"),
            "hora_visita": self.pick("08:00:00", "12:00:00", "15:00:00", "16:00:00"),
            "datos": self.pick(
                "null", '{"a": 1}', "{broken", "a\r\nb\\\0 ", "x" * 40_000
            ),
            "firma": self.pick(b"", b"\0\xff"),
            **self.stamps(),
        }

    def loan(self, loan_id: int) -> dict:
        is_reviewed = loan_id < FIRST_REVIEW_LOAN_ID
        return {
            "solicitud_id": self.key(LOAN_COUNT, hot=0.25) if loan_id > 1 else 1,
            "esquema_cobro_id": self.pick(1, 1, 2, 3, 3, 9),
            "cuenta": (
                self.account(0.25)
                if is_reviewed
                else self.pick(*ACCOUNTS_IN_REVIEW, "002")
            ),
            "fecha_contrato": self.day(),
            "monto": self.money(),
            "validado": 3 if is_reviewed else self.pick(0, 3),
            "revisado": 3 if is_reviewed else self.pick(0, 1, None),
            "credito_anterior_id": self.pick(
                None, loan_id - 1, loan_id - 1, self.key(LOAN_COUNT)
            ),
            **self.stamps(),
        }

    def drawdown_key(self) -> dict:
        return {
            "credito_id": self.key(LOAN_COUNT),
            "no_disposicion": self.pick(1, 1, 2, 3),
        }

    def drawdown(self, _: int) -> dict:
        return {
            **self.drawdown_key(),
            "estatus": self.pick(0, 1, 1, 2, 5),
            "monto": self.money(),
            "fecha_creacion": self.instant(),
        }

    def instalment(self, _: int) -> dict:
        due_date = self.day()
        payment_date = due_date and due_date + timedelta(
            self.choice([-1, 0, 0, 1, 30, 31])
        )
        key = self.drawdown_key()
        is_settled = (key["credito_id"] or 0) > 40
        return {
            **key,
            "fecha_ven": due_date,
            "fecha_pago": self.pick(payment_date, payment_date, self.day()),
            "estatus": self.pick(
                *["PAG"] * 4,
                *["PEND"] * (0 if is_settled else 3),
                "CAN",
                "pend",
                "PAG ",
            ),
            **self.stamps(),
        }

    def charge(self, _: int) -> dict:
        concept_ids = [47] * 6 + [
            48,
            49,
            50,
            51,
            141,
            142,
            204,
            205,
            206,
            207,
            230,
            999,
        ]
        return {
            "cronograma_id": self.key(900),
            "credito_id": self.pick(1, 2**63 - 1),
            "ncconceptos_id": self.pick(*concept_ids),
            "monto": self.money(),
            "monto_pag": self.pick(Decimal(0), self.money()),
        }

    def attributes(self) -> list[dict]:
        values_by_concept = {
            301: ["SEM", "MEN", "sem", "MEN ", ""],
            302: ["A", "B", " A", "None", "nan", ""],
            304: [
                "12",
                " 1.5 ",
                "1e2",
                ".5",
                "5.",
                "12%",
                "1,5",
                "NaN",
                "Infinity",
                "1d",
                "1e999",
                "",
            ],
            305: [
                "2",
                "2.0",
                "2.5",
                "2e1",
                "-0",
                "dos",
                " <NA> ",
                "9223372036854775808",
                "3\n",
            ],
            306: [
                "2024-02-29",
                "2023-02-29",
                "29/02/2024",
                "1/2/2024",
                "2024-1-2",
                " 2024-01-02 ",
            ],
        }
        rows = []
        for loan_id in [*range(1, LOAN_COUNT + 2), None]:
            in_review = loan_id is None or loan_id >= FIRST_REVIEW_LOAN_ID
            for concept_id, values in values_by_concept.items():
                values = values + ["TWICE"] * in_review
                for _ in range(
                    self.choice([0, 1, 1, 2 if in_review or concept_id > 302 else 1])
                ):
                    row = {
                        "credito_id": loan_id,
                        "conceptos_id": concept_id,
                        "valor": self.pick(*values),
                    }
                    rows.append({"tabla": "crdatos_credito", **row})
        labels = ["9", "10", "apoyo", "Zona", "", "None", "😀", "￮"]
        for _ in range(200):
            row = {
                "conceptos_id": self.pick(302, 303, 313),
                "valor": self.pick(*labels),
            }
            rows.append(
                {"tabla": "crdatos_disposiciones", **self.drawdown_key(), **row}
            )
        return rows

    def log_entry(self, _: int) -> dict:
        log_type_id = self.pick(*[3, 4, 5, 16] * 4, 21, 22, 30, 77)
        in_review = self.random() < 0.15
        if log_type_id == 16:
            texts = ["5", " 2.5 ", "-3", "+1e3", "7."] + [
                "",
                "NaN",
                "1e999",
                "$5",
                "0x10",
            ] * in_review
        else:
            texts = ["1/2/2024", " 29/02/2024 "] + [
                "",
                "31/4/2024",
                "1/2/24",
                "2024-01-02",
            ] * in_review
        account = self.account(0.05 if log_type_id in (21, 22) else 0.4)
        return {
            "tipo_bitacora_id": log_type_id,
            "dato": self.choice(ACCOUNTS_IN_REVIEW) if in_review else account,
            "observaciones": self.pick(*texts, null=0.2),
            "fecha_creacion": self.instant(self.pick(*BOUNDARY_DATES, null=0.3)),
        }

    def balance(self) -> dict:
        source_table = self.choice(
            ["crsaldo_cartera_actual", "fl_saldos_pago", *["fl_saldos_pagare"] * 3]
        )
        run_date = self.pick(*NOTE_DATES)
        if source_table == "fl_saldos_pago":
            run_date = self.pick(
                *(date(2024, 12, day) for day in (2, 27, 28, 31)), date(2025, 1, 2)
            )
        rating = self.pick("A1", "B", "C", "D", "E", "b")
        is_current_balance = source_table == "crsaldo_cartera_actual"
        return {
            "tabla": source_table,
            "cuenta": self.account(0.15),
            "no_disposicion": (
                self.pick(-1, -1, -1, 1) if is_current_balance else self.pick(1, 1, 2)
            ),
            "dias_venc": self.pick(-3, 0, 1, 7, 8, 25, 31, 91, 600, 2**62),
            "calificacion": rating,
            "tipo_cliente_id": self.pick(1, 2, 7),
            "gestor_id": self.pick(
                1, 1, self.randint(1, 30), null=0.3 if rating == "B" else 0
            ),
            "asesor_id": self.key(30),
            "monto": self.money(),
            "fecha_ejecucion": run_date,
            "fecha_creacion_proceso": self.pick(
                run_date, run_date, self.choice(NOTE_DATES)
            ),
        }

    def itemised(self, _: int) -> dict:
        return {
            "cuenta": self.account(),
            "no_disposicion": self.pick(1, 2),
            "fecha_ejecucion": self.pick(*NOTE_DATES),
            **{name: self.money() for name in ("capital", "interes", "cargos")},
            "dias_venc": self.pick(-3, 0, 31, 91),
        }

    def employee(self) -> dict:
        names = ["Ana", "", " Bo ", "\tCy\r\n", " Di ", "José", "José", "​El"]
        return {
            "num_empleado": self.key(30),
            **{
                column: self.pick(*names, None)
                for column in ("nombres", "apellido_pat", "apellido_mat")
            },
            "puesto_asig": self.pick(145, 145, 158, 160, 160, 199),
            "fecha_baja": self.pick(date(2024, 1, 1), date(2030, 1, 1), null=0.85),
        }

    def factor(self) -> dict:
        day = date(2024, 11, 1) + timedelta(self.randrange(61))
        return {
            "no_empleado": self.key(30),
            "bucket": self.pick("B1", "B1", "B1", "B2", "B2", "B3", "b1", "B1 "),
            "con_factor_traspaso": self.pick(
                -5.0, 0.0, 55.0, 60.0, 69.0, 80.0, 95.0, NAN, INFINITY
            ),
            "fecha_creacion": self.pick(self.instant(day)),
        }

    def loose_application(self) -> dict:
        numbers = [
            "12",
            "12.0",
            " 7 ",
            "1.5",
            "1e3",
            "1e30",
            "1e999",
            "x",
            "",
            "nan",
            "0.0000000005",
        ]
        timestamps = [
            "2024-03-10",
            "2024-03-10 02:30:00",
            "2024-11-03T01:30:00.000001Z",
            "2024-02-30",
        ]
        timestamps += [
            "2024-12-31T23:00:00-06:00",
            "2024-12-31T24:00:00",
            "2024-12",
            "ayer",
            "None",
            "",
        ]
        values_by_column = {
            **dict.fromkeys(
                ["id", "persona_id", "monto_solicitado", "ingreso_mensual"], numbers
            ),
            **dict.fromkeys(
                ["fecha_nacimiento", "fecha_creacion", "fecha_modificacion"], timestamps
            ),
            "tiene_garantia": ["TRUE", "false", "1", "0", "yes", " true", "", "<NA>"],
            "folio": ["", "None", " a "],
        }
        return {
            column: self.pick(*values) for column, values in values_by_column.items()
        }

    def landed(
        self, table: str, rows: list[dict], corruption_rate: float
    ) -> list[dict]:
        lines = []
        for day in (1, 3, 9, 15, 16, 20, 27, 31):
            for line_number in range(25 if day == 1 else 9):
                row = dict(self.choice(rows))
                if self.random() < 0.4:
                    column = "estatus" if "estatus" in row else self.choice(list(row))
                    row[column] = self.choice(rows).get(column)
                if self.random() < 0.2:
                    del row[self.choice(list(row))]
                if day > 15:
                    row["extra"] = self.pick(True, 1.5, [1], {"id": 1}, 'a "b": 1,')
                line = json.dumps(row, default=_json_default)
                if day != 3 and self.random() < corruption_rate:
                    invalid_lines = [
                        '{"id": "7"}',
                        '{"id": 7.0}',
                        '{"fecha_creacion": "2024-12-01"}',
                        "{}",
                    ]
                    line = self.choice(
                        [
                            *invalid_lines,
                            line[:-3],
                            line + line,
                            f"[{line}]",
                            "",
                            "null",
                        ]
                    )
                metadata = {
                    "fecha_ejecucion": date(2024, 12, day),
                    "fragmento": self.choice([0, 2, 10]),
                }
                lines.append(
                    {"tabla": table, **metadata, "no_linea": line_number, "linea": line}
                )
        return lines

    def catalogs(self) -> list[dict]:
        code_catalogs = {
            "ncconceptos": {
                301: "CRE_CLV_FRE_PAG",
                302: "CRE_FTE_FDO",
                303: "ETIQ_CRED",
                313: "ETIQ_CRED",
                304: "CRE_TASA",
                305: "CRE_DEPENDIENTES",
                306: "CRE_FECHA_FIRMA",
            },
            "nctipos_bitacora": {
                3: "COB",
                4: "COB",
                21: "CRE_FECHA_NUEVA",
                22: "CRE_FECHA_ANTERIOR",
                30: None,
            },
            "crestatus_disposiciones": {0: "CAN", 1: "ACT", 2: None, 5: "ACT"},
            "ncfrecuencias_pago": {1: "SEM", 2: "MEN", 3: None, 4: "TWICE", 5: "TWICE"},
            "regiones": {1: "R2", 2: "R10", 3: None, 4: "r1", 7: "R2"},
            "prproductos": dict.fromkeys([1, 2, 3]),
            "crcat_esquemas_cobro": dict.fromkeys([1, 2, 3]),
            "nctipo_cliente": dict.fromkeys([1, 2, 3]),
            "puestos": dict.fromkeys([145, 158, 160]),
        }
        rows = [
            {
                "tabla": name,
                "id": key,
                "clave": code,
                "descripcion": None if key == 2 else f"label {key}",
            }
            for name, entries in code_catalogs.items()
            for key, code in entries.items()
        ]
        range_catalogs = {
            "cat_buckets": [
                ("B0", "ASESOR", None, 0, 0),
                ("B1", "ASESOR", None, 0.5, 7),
                (None, "ASESOR", None, 8, 30),
                ("B2", "GESTOR", None, 22, 31),
                ("B9", "gestor", None, 100, None),
                ("B10", None, None, 600, INFINITY),
                ("B11", "GESTOR", None, 95, 90),
            ],
            "ifconf_bolsa_semanal": [
                (None, None, "145", 0, 54.99),
                (None, None, "145", 60, 80),
                (None, None, "145", 80, INFINITY),
                (None, None, "158", 40, 70),
                (None, None, "0158", 68, 85),
                (None, None, "158", 90, None),
                (None, None, None, 0, 100),
            ],
        }
        range_columns = (
            "clave",
            "responsable",
            "puesto_id",
            "rango_inicio",
            "rango_fin",
        )
        return rows + [
            {"tabla": name, "id": key, **dict(zip(range_columns, entry))}
            for name, entries in range_catalogs.items()
            for key, entry in enumerate(entries)
        ]


def _json_default(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    return value.isoformat() if isinstance(value, date) else float(value)
