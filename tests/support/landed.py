"""Pure-Python reference implementation of the ingestion rules, applied to one landed file at a time."""

import math
import re
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support.files import NumericCell, parse_csv_rows, parse_xlsx_tabs
from tests.support.tables import read_rows

REVENUE_HEADER = [
    "nome",
    "data_venda",
    "mes",
    "ano",
    "valor_receita",
    "faturamento",
    "valor",
]
CONTRACTS_HEADER = "Data do Pagamento,Tipo Produto,Nome,WhatsApp,Quantidade de vezes,Valor parcela,Vendedor,Comentarios"
STATEMENT_HEADER = "CodGrupo,Descricao,Valor"


def get_or_default(items, position, default=None):
    return items[position] if position < len(items) else default


def get_labeled_positions(header):
    return [position for position, label in enumerate(header) if label]


def deduplicate_labels(header):
    prior_counts = [
        header[:position].count(label) for position, label in enumerate(header)
    ]
    return [
        f"{label}.{count}" if label and count else label
        for label, count in zip(header, prior_counts)
    ]


def parse_amount(cell):
    if not isinstance(cell, NumericCell):
        cell = re.sub(r"[. \t\r\n\xa0]", "", (cell or "").replace("R$", ""))
        if not re.fullmatch(r"[+-]?[0-9]+(,[0-9]+)?", cell):
            return None
    amount = Decimal(cell.replace(",", "."))
    return (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(amount) < 10**16
        else None
    )


def day(cell):
    try:
        if isinstance(cell, NumericCell):
            return date(1899, 12, 30) + timedelta(days=math.floor(float(cell)))
        if match := re.fullmatch(
            r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *", cell or ""
        ):
            return date(*map(int, reversed(match.groups())))
        if match := re.fullmatch(r" *([0-9]{4})-([0-9]{2})-([0-9]{2}) *", cell or ""):
            return date(*map(int, match.groups()))
    except (ValueError, OverflowError):
        pass
    return None


def parse_int(cell):
    if isinstance(cell, NumericCell):
        return (
            int(float(cell))
            if float(cell).is_integer() and abs(float(cell)) < 2**63
            else None
        )
    return int(cell) if re.fullmatch(r" *[0-9]{1,9} *", cell or "") else None


def total(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def has_valid_layout(kind, rows):
    if rows and kind == "revenue":
        return len(get_labeled_positions(rows[0])) == 7
    if rows and kind == "expenses":
        return get_or_default(get_or_default(rows, 1, []), 0) == "DESPESAS" and any(
            "TOTAL" in (get_or_default(row, 0) or "") for row in rows[2:]
        )
    return (
        bool(rows)
        and kind == "targets"
        and len(get_labeled_positions(get_or_default(rows, 2, []))) == 6
    )


def revenue_rows(file, rows):
    return [
        {
            **_place(file, row_pos),
            **{
                name: get_or_default(row, i)
                for name, i in zip(REVENUE_HEADER, get_labeled_positions(rows[0]))
            },
        }
        for row_pos, row in enumerate(rows[1:], start=1)
    ]


def build_grid_rows(file, rows):
    return [
        {**_place(file, row_pos), "ano": file["ano"], "cells": cells}
        for row_pos, cells in enumerate(rows)
    ]


def _place(file, row_pos):
    return {
        "sheet_id": file["file_id"],
        "row_pos": row_pos,
        "branch_id": file["branch_id"],
    }


class LandedFiles:
    """Parsed CSV exports and workbooks from a data directory."""

    def __init__(self, data_dir):
        self.rules = read_rows(data_dir, "expense_rules")
        self.exports = [
            (file, parse_csv_rows(file["file_text"]))
            for file in read_rows(data_dir, "csv_exports")
        ]
        self.workbooks = [
            (file, parse_xlsx_tabs(file["file_bytes"]) or {})
            for file in read_rows(data_dir, "workbooks")
        ]

    def fit_exports(self, kind):
        return [
            (file, rows)
            for file, rows in self.exports
            if file["file_kind"] == kind and has_valid_layout(kind, rows)
        ]

    def fit_finance_workbooks(self):
        return [
            (file, tabs)
            for file, tabs in self.workbooks
            if file["file_kind"] == "finance"
            and has_valid_layout("revenue", tabs.get("Receita"))
            and has_valid_layout("expenses", tabs.get("Despesas"))
        ]

    def lines(self, kind, labels):
        for file, tabs in self.workbooks:
            header, *rows = next(iter(tabs.values()), None) or [[]]
            if file["file_kind"] == kind and all(
                header.count(label) == 1 for label in labels.split(",")
            ):
                for row_pos, row in enumerate(rows, start=1):
                    yield file, row_pos, [
                        get_or_default(row, header.index(label))
                        for label in labels.split(",")
                    ]

    def contracts(self):
        return [
            (
                file["file_id"],
                row_pos,
                file["branch_id"],
                day(cells[0]),
                *cells[1:4],
                parse_int(cells[4]),
                parse_amount(cells[5]),
                *cells[6:],
            )
            for file, row_pos, cells in self.lines("contracts", CONTRACTS_HEADER)
        ]

    def budget(self):
        return [
            (file, row_pos, cells[0], cells[1], parse_amount(cells[2]))
            for file, row_pos, cells in self.lines("statement", STATEMENT_HEADER)
        ]

    def row_tables(self):
        """Convert the valid exports and contract workbooks to row-level input tables."""
        columns = "sheet_id row_pos branch_id paid tipo_produto nome whatsapp quantidade_de_vezes amount vendedor"
        contracts = [dict(zip(columns.split(), record)) for record in self.contracts()]
        for row in contracts:
            row["data_pagamento"] = row["paid"] and datetime.combine(
                row["paid"], time()
            )
            row["valor_numero"] = (
                None if row["amount"] is None else float(row["amount"])
            )
        return {
            "contract_rows": contracts,
            "revenue_rows": [
                row
                for sheet in self.fit_exports("revenue")
                for row in revenue_rows(*sheet)
            ],
            "expense_grid": [
                row
                for sheet in self.fit_exports("expenses")
                for row in build_grid_rows(*sheet)
            ],
            "target_grid": [
                row
                for sheet in self.fit_exports("targets")
                for row in build_grid_rows(*sheet)
            ],
            "expense_rules": self.rules,
        }
