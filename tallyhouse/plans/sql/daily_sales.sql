SELECT * EXCLUDE (basis) FROM sales_measures WHERE basis = 'feed'
