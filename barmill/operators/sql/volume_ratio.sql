((200 * volume::HUGEINT + avg_volume_30d) // nullif(2 * avg_volume_30d::HUGEINT, 0)) / 100
