-- Label correlations resting on more than 100 complete pairs and defined.
SELECT * FROM ({label_correlation}) WHERE n > 100 AND r IS NOT NULL
