"""Classification of expenses into income statement categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_dimension_lookup
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.tables import INPUT_SCHEMAS, literal_table

# Standard expense names by category, spelled exactly as they appear in the source sheets.
STANDARD_RULES = {
    "Custos Variáveis (CPV)": (
        "Despesas com matéria-prima",
        "Despesas de transporte e logística",
        "Mecanicos",
        "Manutenção de equipamentos",
    ),
    "Despesas Comerciais": (
        "Despesas com marketing e publicidade",
        "Despesas com viagens e deslocamentos",
        "Despesas com telefonia móvel e fixa",
        "Trafego",
        "Google Ads",
        "Meta Ads",
        "LinkedIn Ads",
        "CRM",
        "Landin page",
    ),
    "Impostos": ("Impostos e taxas",),
    "Desenvolvimento Pessoal": ("Treinamento",),
}


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Build the default rule table, used when no custom rules are provided."""
    rows = [
        (name, category) for category, names in STANDARD_RULES.items() for name in names
    ]
    return literal_table(spark, rows, INPUT_SCHEMAS["expense_rules"])


def classify_expense(
    expenses: DataFrame, rules: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `categoria` by exact name lookup in `rules`, falling back to the default category."""
    joined = join_dimension_lookup(
        expenses, "nome_despesa", rules, match="nome_despesa", take="categoria"
    )
    return joined.withColumn(
        "categoria", F.coalesce("categoria", F.lit(settings.default_category))
    )
