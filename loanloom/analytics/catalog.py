"""Registry of reports by name. ``Warehouse.apply`` runs a report with the warehouse's parameters."""

from loanloom.analytics import (
    credit,
    delinquency,
    finance,
    lenders,
    networks,
    origination,
    payments,
    returns,
    revisions,
)

REPORTS = {
    "calendar_daily_cash": payments.daily_cash,
    "transfer_reconstruction": payments.transfers,
    "repayment_reversal_netting": payments.net_of_reversals,
    "unabsorbed_reversals": payments.unabsorbed_reversals,
    "delinquency_rollup": delinquency.rollup,
    "delinquency_roll_rates": delinquency.roll_rates,
    "delinquency_projection": delinquency.projection,
    "delinquency_episodes": delinquency.episodes,
    "delinquency_as_reported": revisions.delinquency_as_reported,
    "vintage_curves": delinquency.vintage_curves,
    "collections_worklist": delinquency.collections_worklist,
    "approx_arrears_quantiles": delinquency.arrears_quantiles,
    "origination_funnel": origination.funnel,
    "borrower_history_at_request": origination.borrower_history_at_request,
    "lender_portfolio": lenders.portfolio,
    "lender_cash_distribution": lenders.cash_distribution,
    "approx_active_lenders": lenders.active_lenders,
    "approx_dominant_lenders": lenders.dominant_lenders,
    "credit_grade_migration": credit.grade_migration,
    "credit_score_discrimination": credit.score_discrimination,
    "credit_score_stability": credit.score_stability,
    "linked_customer_groups": networks.linked_groups,
    "default_exposure_chains": networks.exposure_chains,
    "related_party_funding": networks.related_party_funding,
    "loan_realised_yield": returns.realised_yield,
    "loan_book_rollforward": finance.book_rollforward,
    "partner_commission_accrual": finance.commission_accrual,
    "maturity_ladder": finance.maturity_ladder,
    "write_off_recoveries": finance.write_off_recoveries,
}
