SELECT * FROM $listed_outlines LEFT JOIN tract_demographics USING (geoidfq)
