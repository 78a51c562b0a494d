"""ledgerline: a Spark-native warehouse for courier deliveries and restaurant settlement.

Raw courier pages and delivery records (as an HTTP API returns them) are typed, staged,
merged into a courier dimension and a delivery fact, and aggregated into two reports in
exact decimal arithmetic: a monthly courier payout ledger and a daily restaurant settlement.
Every step is a DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
