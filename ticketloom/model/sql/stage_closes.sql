SELECT * REPLACE (fund_name.trim() AS fund_name) FROM fund_closes
