"""Championship, career, pace and strategy analysis.

Throughout this package, `laps` has one cleaned row per car and lap
(`silver.cleaning.session_laps`), and `results` has one row per car that ran in a race or sprint
(`gold.classification.compute_car_results`).
"""
