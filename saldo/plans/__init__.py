"""Load plans: logged mart loads, period backfills, resumes and restatements."""
