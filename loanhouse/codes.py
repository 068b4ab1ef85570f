"""Reference codes used by the source loan system."""

# Charge concepts of instalment detail lines (ncconceptos_id). The second id of a pair is its tax.
CAPITAL = (47,)
INTEREST = (48, 49)
DEFAULT_INTEREST = (50, 51)
MEMO_DEFAULT_INTEREST = (141, 142)
LATE_FEE = (204, 205)
MISSED_PAYMENT_FEE = (206, 207)
INSURANCE = (230,)

# Instalment states.
PAID = "PAG"
PENDING = "PEND"
CANCELLED = "CAN"

# Drawdown states: cancelled is identified by id, active by catalog code.
DRAWDOWN_CANCELLED = 0
DRAWDOWN_ACTIVE = "ACT"

# Completed review stage, supplier collection scheme, and the sentinel drawdown number that
# marks account-level rows in the portfolio state.
REVIEW_DONE = 3
SUPPLIER_SCHEME = 3
WHOLE_ACCOUNT = -1

# Attribute codes (clave in ncconceptos).
PAYMENT_FREQUENCY = "CRE_CLV_FRE_PAG"
FUNDING_SOURCE = "CRE_FTE_FDO"
YEARLY_RATE = "CRE_TASA"
DEPENDANTS = "CRE_DEPENDIENTES"
SIGNING_DATE = "CRE_FECHA_FIRMA"
DRAWDOWN_LABEL = "ETIQ_CRED"

# Audit log types: by id, then by catalog code.
CALL = 3
VISIT = 4
PROMISE = 5
CONTACTS = (CALL, VISIT, PROMISE)
LIMIT_INCREASE = 16
NEW_CONTRACT_DATE = "CRE_FECHA_NUEVA"
FORMER_CONTRACT_DATE = "CRE_FECHA_ANTERIOR"

# Staff positions, and the roles in charge of delinquency buckets.
ADVISER_POSITIONS = (145, 158)
COLLECTOR_POSITION = 160
ADVISER_ROLE = "ASESOR"
COLLECTOR_ROLE = "GESTOR"

WORST_RATING = "E"
