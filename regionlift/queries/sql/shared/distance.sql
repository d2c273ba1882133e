2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)))
