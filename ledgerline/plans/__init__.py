"""Query plans over the warehouse: couriers, deliveries, the ledger, settlement and audits."""
