"""Cash-flow, income-trend, counterparty and credit analyses of the payment facts."""
