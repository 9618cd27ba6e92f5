CASE WHEN lon IS NOT NULL THEN least(greatest(floor(lon / 1e-2), -2147483648), 2147483647)::INTEGER END
