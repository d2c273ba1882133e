SELECT * FROM channel_mart
