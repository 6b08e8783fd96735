SELECT * FROM catchments SEMI JOIN metros USING (metro_key)
