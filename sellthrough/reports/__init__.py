"""Standard head office reports: new customers, selling days, seller rankings and coverage."""
