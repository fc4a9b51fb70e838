"""Business rules and scorecard of the monthly customer-primacy job.

Every list, cap and weight the scoring rules depend on lives here as a
frozen dataclass with the production values as defaults, so a backtest or
a what-if run can swap any of them without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Account transaction codes that count as customer use of a checking or
# sight account (code 139 is handled separately, see `usage_keyword_code`).
USAGE_TX_CODES: tuple[int, ...] = (
    9, 46, 49, 67, 68, 69, 70, 74, 77, 78, 86, 87, 92, 127, 128, 129, 131, 142,
    147, 153, 154, 156, 164, 165, 168, 169, 170, 171, 172, 173, 174, 175, 178,
    181, 183, 184, 186, 187, 192, 194, 195, 196, 197, 198, 201, 205, 215, 216,
    223, 224, 231, 233, 235, 236, 241, 245, 250, 264, 269, 289, 313, 347, 348,
    349, 357, 358, 375, 378, 383, 384, 406, 849, 858, 868, 869, 872, 873, 877,
    878, 891, 895, 916, 917, 918, 925, 930, 937, 943, 953, 954, 960, 969, 971,
)

# Memo fragments that disqualify a code-139 posting: salary (remuneración,
# sueldo), pension, fees (honorarios), medical leave (licencia), advances
# (anticipo) and reviews (revisión). Matched as upper-case substrings.
USAGE_EXCLUDED_MEMO_KEYWORDS: tuple[str, ...] = (
    "EMUNERAC", "ENSION", "SUELDO", "HONORARIO", "LICENCIA", "ANTICIPO", "REVISIO",
)

# Acquirer merchant codes whose credit-card purchases are not customer spend.
CARD_EXCLUDED_MERCHANT_CODES: tuple[int, ...] = (
    10005002, 10000004, 10008906, 10001561, 10009907, 10001722, 10001721, 10001554,
    10002000, 10002001, 10001553, 10001728, 10001741, 31715083, 31720117, 31720001,
    31720052, 31715113, 31719976, 31715164, 10001781, 30916778, 30108701, 30587901,
    29524424, 29290776, 29403988, 29640947, 29518122, 29743479, 29431566, 29370869,
    30301277, 30242750, 29654514, 29678936, 29730040, 29621772, 29391580, 30192729,
    29602115, 29594937, 29868298, 29690332, 31720028, 31720060, 31720095, 31720036,
    31715032, 31719984, 31720125, 31715180, 31715210, 31715369, 31720133, 31995906,
    29654492, 29444382,
)

# Credit-card invoice types that are purchases or their reversals.
CARD_INVOICE_TYPES: tuple[str, ...] = (
    "COMPRAS", "ANULACION DE COMPRAS", "DEVOLUCION DE DINERO", "ANULACION DEVOLUCION", "CAMBIO",
)

# Online payment-button merchant names and the management category of each.
ONLINE_MERCHANT_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("Tienda Central", "TIENDAS POR DEPARTAMENTO"),
    ("Hogar Total", "MEJORAMIENTO HOGAR"),
    ("Mercado Diario", "SUPERMERCADOS"),
    ("Viajes", "VIAJES"),
    ("Seguros", "SEGUROS"),
)

# Online payment-button merchant codes whose messages count as spend.
ONLINE_MERCHANT_CODES: tuple[str, ...] = ("001", "002", "003", "004", "005", "006", "007")

# Characters stripped around codes before they are matched: spaces, tabs and line breaks.
WHITESPACE = " \t\n\r"
# What is stripped from a category code before it is looked up as text.
BLANKS = " \t"


@dataclass(frozen=True)
class UsageRules:
    """Which checking-account postings count as use of the account."""

    tx_codes: tuple[int, ...] = USAGE_TX_CODES
    keyword_code: int = 139
    excluded_keywords: tuple[str, ...] = USAGE_EXCLUDED_MEMO_KEYWORDS
    salary_keywords: tuple[str, ...] = ("EMUNERAC", "SUELDO")
    not_reversal: str = "N"
    monthly_cap: float = 20.0
    months: int = 3
    contract_max_age_days: int = 60


@dataclass(frozen=True)
class SpendRules:
    """Filters and signs of the three payment channels."""

    override_merchant_name: str = "EASY"
    override_category: str = "MEJORAMIENTO HOGAR"
    debit_steps: tuple[str, ...] = ("OK", "RV")
    debit_reversal_step: str = "RV"
    card_excluded_merchants: tuple[int, ...] = CARD_EXCLUDED_MERCHANT_CODES
    card_invoice_types: tuple[str, ...] = CARD_INVOICE_TYPES
    card_negative_sign: str = "-"
    online_approved: str = "000"
    online_sale: str = "0210"
    online_reversal: str = "0430"
    online_void: str = "5210"
    online_merchant_codes: tuple[str, ...] = ONLINE_MERCHANT_CODES
    online_categories: tuple[tuple[str, str], ...] = ONLINE_MERCHANT_CATEGORIES
    online_default_category: str = "OTROS"
    monthly_count_cap: float = 12.0
    months: int = 3


@dataclass(frozen=True)
class DebtRules:
    """Materiality and selection of the two debt reports."""

    lag_months: int = 1
    materiality: int = 10
    system_scale: int = 1000
    direct_debtor: int = 1
    consumer_credit: int = 2
    bank_company: str = "BANCO"
    card_company: str = "CMR"


@dataclass(frozen=True)
class IncomeRules:
    floor: int = 150_000
    cap: int = 15_000_000


@dataclass(frozen=True)
class Scorecard:
    """Product groups, weights and tier cut-offs of the primacy score."""

    core_products: tuple[str, ...] = ("checking", "sight_account", "primary_card", "salary_deposit")
    secondary_products: tuple[str, ...] = (
        "term_deposit", "mutual_funds", "additional_card", "insurance",
        "account_autopay", "card_autopay", "mortgage",
    )
    minor_products: tuple[str, ...] = ("transit_card", "savings")
    # Weights inside the holdings sub-score.
    holdings_weights: tuple[int, int, int] = (130, 60, 30)
    debt_weight: float = 1000
    usage_weight: float = 1000
    payments_weights: tuple[float, float] = (200, 400)
    # Weights in the overall score, in the order the terms are added.
    total_product_weights: tuple[int, int, int] = (50, 20, 10)
    total_share_of_debt: float = 160
    total_account_use: float = 80
    total_share_of_wallet: float = 160
    total_payment_count: float = 80
    total_category_breadth: float = 160
    # Right-closed upper bounds of each tier; anything above the last bound gets the last label.
    tier_cuts: tuple[float, ...] = (100, 250, 400)
    tier_labels: tuple[str, ...] = ("BAJA", "MEDIA", "ALTA", "MUY ALTA")


@dataclass(frozen=True)
class SegmentRules:
    """Segments for reviewing published scores: income bands (right-closed) over the clamped income."""

    income_cuts: tuple[float, ...] = (500_000, 1_500_000, 5_000_000)
    income_labels: tuple[str, ...] = ("UP TO 500K", "UP TO 1.5M", "UP TO 5M", "ABOVE 5M")
    unknown_income_label: str = "UNKNOWN"


@dataclass(frozen=True)
class PrimacyConfig:
    usage: UsageRules = field(default_factory=UsageRules)
    spend: SpendRules = field(default_factory=SpendRules)
    debt: DebtRules = field(default_factory=DebtRules)
    income: IncomeRules = field(default_factory=IncomeRules)
    scorecard: Scorecard = field(default_factory=Scorecard)
    segments: SegmentRules = field(default_factory=SegmentRules)
    holdings_max_age_days: int = 60
    run_day: int = 4


DEFAULT_CONFIG = PrimacyConfig()
