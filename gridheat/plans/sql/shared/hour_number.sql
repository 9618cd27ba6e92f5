(pickup_ts::DATE - DATE '2009-01-01') * 24 + hour(pickup_ts)
