"""Small input tables with a high density of edge cases.

All names, phone numbers, amounts and corrupt files are synthetic test data.
"""

import random
import unicodedata
from datetime import datetime, timedelta

from ledgerloom.functions.dates import MONTH_NAMES
from ledgerloom.plans.layouts import CONTRACT_LABELS, REVENUE_COLUMNS
from tests.support.files import make_csv_text, make_xlsx_bytes

NAMES = [
    *["Balcão"] * 8,
    *[
        "Ana Luz",
        "ana luz",
        " Ana  Luz ",
        "Ana Lux",
        "Anna Luz",
        "na Luz",
        "Aan Luz",
        "João",
        "Joao",
        "Zé",
        "Z",
    ],
    *[
        unicodedata.normalize("NFD", "João"),
        "Jo\N{GRINNING FACE}o",
        "Jo\N{FULLWIDTH TILDE}o",
        'Bia "B",\nRio',
    ],
    *["Estimativa", "Estimativa", "estimativa", "Estimativa ", " ", "", None, None],
    *[f"Cliente {number}" for number in range(95, 115)],
]
PHONES = [
    None,
    None,
    "não tem",
    "(00) 00000-0000",
    "99999-0001",
    *[f"(00) 90000-{n:04}" for n in range(300)],
]
SELLERS = ["Canal", "Canal", "Canal", "canal", "Rita", "Ítalo", "Ugo", None]
PRODUCTS = ["Plano", "plano", "Carga", None]
MONEY_TEXTS = [
    *[
        "R$ 100,00",
        "R$ 100,00",
        "R$ 50,00",
        "R$ 1.234,56",
        "-R$ 100,00",
        "+7",
        "0",
        "1234.5",
        "R$ 0,005",
        "-2,995",
    ],
    *[
        "R$\N{NO-BREAK SPACE}9,9",
        "\tR$ 3\n,00 ",
        "R$ -",
        "(10,00)",
        "1,2,3",
        ",5",
        "5,",
        "1e3",
        "R $ 5",
        "#REF!",
    ],
    *["9" * 17, "\N{ARABIC-INDIC DIGIT THREE}", None],
]
NUMBERS = [None] * 12 + [100.0, 350.5, 1.005, -0.125, float("nan"), float("inf"), 1e30]
COUNTS = [None, -1, 0, 1, 1, 2, 2, 3, 12, 60, 200]
DATE_TEXTS = [
    None,
    None,
    "31/02/2025",
    "1/1/0000",
    "5/1/25",
    "2025-1-5",
    "001/1/2025",
    "hoje",
    "1/1/2025\n",
]
BOUNDARY_DATES = [
    (1, 1, 31),
    (1582, 10, 10),
    (2017, 12, 31),
    (2018, 1, 1),
    (2030, 12, 31),
    (2031, 1, 1),
    (9999, 11, 30),
]
EXPENSE_NAMES = [
    "Pneus",
    "pneus",
    "Pneu",
    "CRM",
    "CRN",
    "Taxa de alvara",
    "Aluguel",
    "subtotal",
    "",
    None,
]
EDGE_CASE_MONTH_LABELS = [
    None,
    "Total",
    "Marco",
    "jan",
    "MARÇO/24",
    "\t Abril ",
    "\N{NO-BREAK SPACE}maio",
    "Maiores",
]
RULES = {
    "Pneus": "Custos Variáveis (CPV)",
    "CRM": "Despesas Comerciais",
    "Taxa de alvará": "Impostos",
}


def generate_edge_case_tables(seed=7):
    """Generate rows for all eight input tables, keyed by table name."""
    rng = RandomDataGenerator(seed)
    row_keys = [
        (sheet_id, row_pos)
        for sheet_id in range(6)
        for row_pos in rng.positions(300 if sheet_id == 0 else 50)
    ]
    contracts = [{**rng.place(*key), **rng.contract()} for key in row_keys]
    revenue = [
        {**rng.place(*key), **dict(zip(REVENUE_COLUMNS, rng.revenue_row()))}
        for key in row_keys
    ]
    edited_keys = [
        *rng.sample(row_keys, 60),
        *[(9, row_pos) for row_pos in range(10)],
        *[row_keys[0]] * 30,
    ]
    edits = [
        {**rng.place(*rng.choice(edited_keys)), **rng.contract(), **rng.edit(edit_id)}
        for edit_id in range(200)
    ]
    duplicates = [
        {**row, "sheet_id": 7, "row_pos": i} for i, row in enumerate(contracts[:40] * 2)
    ]
    undated = [
        {**rng.place(8, i), "quantidade_de_vezes": n}
        for i, n in enumerate([2**63 - 1, 2**62, -(2**63)])
    ]
    return {
        "contract_rows": contracts + duplicates + undated,
        "revenue_rows": revenue
        + [{**rng.place(8, i), **rng.undated_gateway_row(i)} for i in range(40)],
        "contract_edits": edits + edits[:20],
        "expense_grid": rng.grid([rng.expense_sheet() for _ in range(30)]),
        "target_grid": rng.grid([rng.target_sheet() for _ in range(30)]),
        "expense_rules": [
            {"nome_despesa": name, "categoria": category}
            for name, category in RULES.items()
        ],
        "csv_exports": rng.files("file_text", rng.exports()),
        "workbooks": rng.files("file_bytes", rng.workbooks()),
    }


class RandomDataGenerator(random.Random):
    """Generates random cells, rows, sheets and files."""

    def rarely(self):
        return self.random() < 0.12

    def positions(self, count):
        """Return sorted row positions, sparse enough to span several row blocks."""
        return sorted(self.sample(range(1, 450_000), count))

    def moment(self):
        if self.rarely():
            return datetime(*self.choice(BOUNDARY_DATES), 12)
        month_start = datetime(
            self.choice([2023, 2024, 2024, 2025, 2025]),
            self.choice([1, 2, 3, 5, 6, 12]),
            1,
        )
        return month_start + timedelta(
            days=self.choice([-1, 0, 0, 17, 18, 19, 21, 28]), hours=self.choice([0, 23])
        )

    def place(self, sheet_id, row_pos):
        received_at = self.choice(
            [None, datetime(2025, 1, 1), datetime(2025, 6, 1), datetime(2025, 7, 1, 3)]
        )
        return {
            "sheet_id": sheet_id,
            "row_pos": row_pos,
            "branch_id": self.choice([1, 1, 1, 2, -3]),
            "received_at": (
                received_at
                if self.rarely()
                else datetime(2024, 1, 1) + timedelta(hours=self.randrange(9999))
            ),
        }

    def contract(self):
        return {
            "data_pagamento": None if self.rarely() else self.moment(),
            "tipo_produto": self.choice(PRODUCTS),
            "nome": self.choice(NAMES),
            "whatsapp": self.choice(PHONES if self.rarely() else PHONES[:5]),
            "quantidade_de_vezes": self.choice(COUNTS),
            "valor_texto": self.choice(MONEY_TEXTS),
            "valor_numero": self.choice(NUMBERS),
            "vendedor": self.choice(SELLERS),
        }

    def edit(self, edit_id):
        kind = self.choice(["upsert", "upsert", "delete", "comment"])
        return {
            "edit_id": edit_id,
            "edited_at": datetime(2025, 7, self.randint(1, 4)),
            "edit_kind": kind,
        }

    def revenue_row(self):
        sold_at = self.moment()
        date_text = self.choice(
            [
                f"{sold_at.day}/{sold_at.month}/{sold_at.year:04}",
                f" {sold_at:%d/%m}/{sold_at.year:04} ",
                str(sold_at.date()),
            ]
        )
        return [
            self.choice(NAMES),
            self.choice(DATE_TEXTS) if self.random() < 0.3 else date_text,
            (
                self.choice([None, "13", "x", "-1"])
                if self.rarely()
                else f" {sold_at.month:02}"
            ),
            (
                self.choice([None, "2025.0", "1234567890"])
                if self.rarely()
                else str(sold_at.year)
            ),
            self.choice(MONEY_TEXTS),
            self.choice(["Gateway", "Gateway", "gateway", None]),
            self.choice(MONEY_TEXTS + [None] * 20),
        ]

    def undated_gateway_row(self, index):
        return {
            "faturamento": "Gateway",
            "data_venda": "31/03/2023" if index == 0 else None,
            "row_pos": index * 30_000,
        }

    def expense_sheet(self):
        labels = [month.title() for month in MONTH_NAMES["pt-BR"]][
            : self.choice([0, 9, 12, 12, 12])
        ]
        header = [
            "Despesas" if self.rarely() else "DESPESAS",
            *labels,
            *self.sample(EDGE_CASE_MONTH_LABELS, self.randint(0, 2)),
        ]

        def make_row(name):
            return [name, *self.choices(MONEY_TEXTS, k=self.randint(8, 16))]

        def make_block():
            return [
                [] if self.rarely() else make_row(self.choice(EXPENSE_NAMES))
                for _ in range(self.randint(0, 4))
            ]

        cash_section = [
            ["TOTAL do ano"],
            header,
            *make_block(),
            make_row(self.choice(["TOTAL", "TOTAL", "SUBTOTAL 1", "Total"])),
        ]
        spacer = [] if self.rarely() else [[]]
        return (
            cash_section
            if self.rarely()
            else [
                *cash_section,
                *spacer,
                ["Parcelado"],
                header,
                *make_block(),
                make_row("Soma"),
            ]
        )

    def target_sheet(self):
        months = [str(month) for month in range(1, 13)]
        if self.random() < 0.6:
            months = self.choices([*months, "1", "13", None], k=self.choice([0, 3, 12]))
        target_values = [None, "dez", "0", "1", "2", " 3 ", "5", "9", "40"]
        year = self.choice(
            ["2024", "2024", "2025", "2025", "2017", "9999", "10000", None]
        )
        rows = [
            [
                "Ano",
                "Mês",
                "Meta 1",
                "Meta 2",
                "Meta 1",
                None if self.rarely() else "Meta 2",
            ],
            *[
                [year if i == 0 else "2001", month, *self.choices(target_values, k=4)]
                for i, month in enumerate(months)
            ],
            ["Total"],
        ]
        unlabeled_pos = self.randint(0, 6)
        return [
            ["Metas"],
            [],
            *[
                [*row[:unlabeled_pos], "nota" if i else None, *row[unlabeled_pos:]]
                for i, row in enumerate(rows)
            ],
        ]

    def grid(self, sheets):
        years = [None, 2023, 2024, 2024, 2025, 2031, 0]
        return [
            {**self.place(sheet_id, row_pos), "ano": self.choice(years), "cells": cells}
            for sheet_id, rows in enumerate(sheets)
            for row_pos, cells in enumerate(rows)
            if self.random() > 0.02
        ]

    def revenue_sheet(self):
        header = [
            "Nome\n(À vista)",
            "Data",
            "Mes",
            "Ano",
            "Valor",
            'Canal; "a={b}"',
            "Valor",
        ]
        rows = [
            header[:6] if self.rarely() else header,
            *[self.revenue_row() for _ in range(self.choice([0, 30, 30]))],
        ]
        unlabeled_pos = self.randint(0, 7)
        return [
            [*row[:unlabeled_pos], "nota" if i else None, *row[unlabeled_pos:]]
            for i, row in enumerate(rows)
        ] + [[], ["curta"]]

    def contract_sheet(self):
        def make_row():
            return [
                self.choice(
                    [45658, 45688.75, 45351, -0.5, 3e6, "31/1/2025", "45658", None]
                ),
                self.choice(PRODUCTS),
                self.choice(NAMES),
                self.choice([90000000001, *PHONES[:8]]),
                self.choice([3, 2.0, 2.5, -1, 1e30, " 12 ", "3x", None]),
                self.choice([350.5, 1.005, 1e30, *MONEY_TEXTS]),
                self.choice(SELLERS),
                self.choice([None, "<b> & \r\n fim "]),
            ]

        header = list(CONTRACT_LABELS)
        column_order = self.sample(range(8), 8) + ([2] if self.rarely() else [])
        rows = [
            header,
            *[[None] * 8 if self.rarely() else make_row() for _ in range(30)],
        ]
        return [[None] * 24 + [row[i] for i in column_order] for row in rows]

    def statement_sheet(self):
        amounts = [-1500.5, -20, 900, 0, "-R$ 10,00", "n/d", None]
        rows = [
            [
                self.choice(["03.10", 4, None]),
                self.choice(EXPENSE_NAMES),
                self.choice(amounts),
            ]
            for _ in range(20)
        ]
        return [["CodGrupo", "Descricao", "valor" if self.rarely() else "Valor"], *rows]

    def exports(self):
        sheet_factories = {
            "revenue": self.revenue_sheet,
            "expenses": self.expense_sheet,
            "targets": self.target_sheet,
        }
        for kind, make_sheet in sheet_factories.items():
            for _ in range(10):
                text = make_csv_text(
                    make_sheet(), self.choice(["\n", "\r\n", "\r\n\r\n"])
                )
                yield from [
                    (kind, self.choice(["", "\N{BYTE ORDER MARK}"]) + text)
                ] * self.choice([1, 1, 4])
            yield from [
                (kind, ""),
                (kind, "<html>Erro</html>"),
                (kind, make_csv_text(make_sheet()) + 'x,"R$ 1'),
            ]
        yield "other_kind", make_csv_text(self.revenue_sheet())

    def workbooks(self):
        for inline in [True, False] * 4:
            yield "contracts", make_xlsx_bytes(
                {"Vendas": self.contract_sheet(), "Notas": [["x"]]}, inline
            )
            yield "statement", make_xlsx_bytes({"DRE": self.statement_sheet()}, inline)
            tabs = {
                "Vazia": [],
                "Despesas": self.expense_sheet(),
                "Receita": self.revenue_sheet() + [["N", 45658, 1]],
            }
            yield "finance", make_xlsx_bytes(tabs, inline)
        intact_xlsx = make_xlsx_bytes({"Receita": self.revenue_sheet()})
        yield from [
            ("finance", intact_xlsx),
            ("other", intact_xlsx),
            ("contracts", intact_xlsx[:-40]),
            ("statement", b""),
        ]
        yield from [
            ("contracts", make_xlsx_bytes({"Vendas": "<row>"})),
            ("contracts", make_xlsx_bytes({})),
        ]

    def files(self, content_column, contents):
        return [
            {
                "file_id": file_id,
                "branch_id": self.choice([1, 1, -3]),
                "ano": self.choice([None, 2024, 2025]),
                "file_kind": kind,
                "received_at": datetime(2025, 6, 1),
                content_column: content,
            }
            for file_id, (kind, content) in enumerate(contents, start=-2)
        ]
