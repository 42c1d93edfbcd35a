"""DataFrame operators of the reconciliation: rollups, batches, documents, joins."""
