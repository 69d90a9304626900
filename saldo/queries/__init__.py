"""Ready-to-run jobs and reports over a folder of ledger source tables.

Each public function takes (spark, root), where root holds the source tables as
`<name>.parquet`, plus keyword parameters with the business defaults below, and returns a
DataFrame. Loads write their marts under a fresh folder in the shared checkpoint folder and
return what they read back.
"""
