-- A lossless CSV round trip returns the dataset unchanged.
SELECT * FROM churn_snapshot
