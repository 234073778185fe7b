SELECT id, candidate, candidate = community AS is_current, score / m AS gain FROM friend_gains
