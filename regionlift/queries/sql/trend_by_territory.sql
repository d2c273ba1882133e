SELECT grain, bucket, tv_region, {measures} FROM by_grain GROUP BY ALL
